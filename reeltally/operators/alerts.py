"""Batch evaluation of abuse detection rules. See `reeltally.streaming.monitor` for streaming."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.times import floor_to_window

# The monitor's timing in seconds: window length, allowed lateness and trigger interval.
WINDOW_SECONDS = 12
LATENESS_SECONDS = 12
TRIGGER_SECONDS = 12


@dataclass(frozen=True)
class AlertRule:
    """Alert when an id in the `subject` column reaches `min_count` events in a tumbling window.

    Windows are epoch-aligned. If `stars` is set, only ratings of exactly that value are counted.
    Events are not deduplicated.
    """

    name: str
    subject: str
    min_count: int
    stars: float | None = None
    window_seconds: int = WINDOW_SECONDS

    def applies(self) -> Column:
        """Return a predicate for matching events, excluding null subjects and timestamps."""
        has_required_fields = col(self.subject).isNotNull() & col("ts").isNotNull()
        if self.stars is None:
            return has_required_fields
        return has_required_fields & (
            col("rating").cast("float") == lit(self.stars).cast("float")
        )

    def alerts(self, counts: DataFrame) -> DataFrame:
        """Build alert rows from ``n_events`` counts per subject and ``window_start``."""
        return counts.where(col("n_events") >= self.min_count).select(
            lit(self.name).alias("alert_rule"),
            col(self.subject).alias("subject_id"),
            "window_start",
            (col("window_start") + self.window_seconds).alias("window_end"),
            "n_events",
        )


# Detect one-star review bombing of a movie and users flooding the service with ratings.
LOW_RATING = AlertRule("low_rating", subject="movie_id", min_count=3, stars=1.0)
USER_FLOOD = AlertRule("user_flood", subject="user_id", min_count=5)
RULES = (LOW_RATING, USER_FLOOD)


def format_alert_message() -> Column:
    """Format an alert row as a message for the on-call engineer."""
    template = "Rule %s: id %d has %d events in one window"
    return format_string(template, "alert_rule", "subject_id", "n_events")


def window_alerts(events: DataFrame, rule: AlertRule) -> DataFrame:
    """Return each subject and window that triggers `rule`, with its final event count."""
    window_start = floor_to_window(col("ts"), rule.window_seconds).alias("window_start")
    grouped = events.where(rule.applies()).groupBy(rule.subject, window_start)
    return rule.alerts(grouped.agg(count("*").alias("n_events")))


def all_alerts(events: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Return the union of `window_alerts` for all `rules`."""
    return reduce(
        DataFrame.unionByName, [window_alerts(events, rule) for rule in rules]
    )


def match_events_to_rules(
    events: DataFrame, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return one row per event and matching rule, in a single pass over `events`.

    Adds ``alert_rule``, ``subject_id`` and the rule's ``min_count`` and ``window_seconds``.
    """
    matches = [
        struct(
            lit(rule.name).alias("alert_rule"),
            when(rule.applies(), col(rule.subject)).alias("subject_id"),
            lit(rule.min_count).alias("min_count"),
            lit(rule.window_seconds).alias("window_seconds"),
        )
        for rule in rules
    ]
    return events.select("*", inline(array(*matches))).where(
        col("subject_id").isNotNull()
    )


def sweep_thresholds(
    events: DataFrame,
    window_lengths: Sequence[int] = (12, 60, 300),
    min_counts: Sequence[int] = range(2, 11),
    rules: Sequence[AlertRule] = RULES,
) -> DataFrame:
    """Count alerts and alerted subjects per rule, window length and threshold, including zeros.

    Events are pre-aggregated once, into time buckets sized to the GCD of the window lengths.
    """
    subject_keys = ["alert_rule", "subject_id"]
    grid_keys = ["alert_rule", "window_seconds", "min_count"]
    exploded_lengths = explode(lit(list(window_lengths)))
    exploded_thresholds = explode(lit(list(min_counts)))
    bucket_start = floor_to_window(col("ts"), gcd(*window_lengths)).alias("tile")
    bucket_counts = (
        match_events_to_rules(events, rules)
        .groupBy(*subject_keys, bucket_start)
        .count()
    )
    window_counts = (
        bucket_counts.withColumn("window_seconds", exploded_lengths)
        .groupBy(
            *subject_keys,
            "window_seconds",
            floor_to_window(col("tile"), col("window_seconds"))
        )
        .agg(F.sum("count").alias("n_events"))
    )
    alert_counts = (
        window_counts.where(col("n_events") >= min(min_counts))
        .withColumn("min_count", exploded_thresholds)
        .where(col("n_events") >= col("min_count"))
        .groupBy(*grid_keys)
        .agg(
            count("*").alias("n_alerts"),
            count_distinct("subject_id").alias("n_subjects"),
        )
    )
    param_grid = (
        events.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([rule.name for rule in rules])).alias("alert_rule"))
        .withColumn("window_seconds", exploded_lengths)
        .withColumn("min_count", exploded_thresholds)
    )
    return param_grid.join(alert_counts, grid_keys, "left").fillna(0)
