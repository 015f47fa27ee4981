"""Reconstruct the live monitor's alerts and dropped late events from the stored topic.

Arrival times are bucketed into triggers. Each rule's ``clock`` column is its maximum event time
over earlier triggers, and its watermark is that value minus the allowed lateness. An event is late
if its window ends at or before the watermark.

The late events are an upper bound on what the monitor drops. When triggers run back to back,
Spark applies the watermark one trigger later, and so still counts some of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_seconds,
)

from reeltally.functions.times import SECONDS_PER_DAY, floor_to_window
from reeltally.operators.alerts import (
    LATENESS_SECONDS,
    RULES,
    TRIGGER_SECONDS,
    AlertRule,
    match_events_to_rules,
)
from reeltally.operators.joins import join_lookup
from reeltally.sources.scratch import materialize

_TRIGGER_KEYS = ["alert_rule", "trigger_start"]
_WINDOW_KEYS = ["alert_rule", "subject_id", "window_start"]


def find_late_events(
    events: DataFrame,
    rules: Sequence[AlertRule] = RULES,
    trigger_seconds: int = TRIGGER_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Return one row per rule and late message, with its lag behind the rule's max event time."""
    late_events = _with_max_event_time(events, rules, trigger_seconds).where(
        _is_late_event(lateness_seconds)
    )
    lag_seconds = (col("clock") - col("ts")).alias("behind_seconds")
    return late_events.select(
        "alert_rule", "message_id", "subject_id", "window_start", lag_seconds
    )


def alert_history(
    events: DataFrame,
    rules: Sequence[AlertRule] = RULES,
    trigger_seconds: int = TRIGGER_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Return each alert once per trigger that raised its count to or past the threshold."""
    on_time = _with_max_event_time(events, rules, trigger_seconds).where(
        ~_is_late_event(lateness_seconds)
    )
    trigger_counts = on_time.groupBy(
        *_WINDOW_KEYS, "trigger_start", "min_count"
    ).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy("trigger_start")
    )
    alerts = trigger_counts.withColumn("n_events", running_count).where(
        col("n_events") >= col("min_count")
    )
    return alerts.select(*_WINDOW_KEYS, "trigger_start", "n_events")


def lateness_sweep(
    events: DataFrame,
    bounds: Sequence[int] = (0, LATENESS_SECONDS, 60, 300, 3_600, SECONDS_PER_DAY),
    rules: Sequence[AlertRule] = RULES,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count the events that each rule would drop for each allowed lateness in `bounds`."""
    late_counts = array(
        *[struct(lit(bound), count_if(_is_late_event(bound))) for bound in bounds]
    )
    per_rule = _with_max_event_time(events, rules, trigger_seconds).groupBy(
        "alert_rule"
    )
    counts = per_rule.agg(count("*").alias("n_events"), late_counts.alias("losses"))
    per_bound = inline("losses").alias("lateness_seconds", "n_late")
    exploded = counts.select("alert_rule", per_bound, "n_events")
    return exploded.withColumn("late_share", col("n_late") / col("n_events"))


def _is_late_event(lateness_seconds: int) -> Column:
    closes_at = col("window_start") + col("window_seconds") + lateness_seconds
    return col("clock").isNotNull() & (closes_at <= col("clock"))


def _with_max_event_time(
    events: DataFrame, rules: Sequence[AlertRule], trigger_seconds: int
) -> DataFrame:
    """Return each rule's events with their window, trigger and prior max event time (``clock``)."""
    windowed_events = materialize(
        match_events_to_rules(events, rules).select(
            "alert_rule",
            "min_count",
            "window_seconds",
            "message_id",
            "subject_id",
            "ts",
            floor_to_window(col("ts"), col("window_seconds")).alias("window_start"),
            floor_to_window(unix_seconds("arrived_at"), trigger_seconds).alias(
                "trigger_start"
            ),
        )
    )
    return join_lookup(
        windowed_events,
        materialize(_max_event_time_by_trigger(windowed_events)),
        _TRIGGER_KEYS,
    )


def _max_event_time_by_trigger(windowed_events: DataFrame) -> DataFrame:
    """Compute each rule's running maximum event time over earlier triggers.

    The maximum is taken within each day and then across days, so no window partition holds more
    than one day's triggers, or one row per day.
    """
    triggers = windowed_events.groupBy(*_TRIGGER_KEYS).agg(F.max("ts").alias("newest"))
    triggers = triggers.withColumn(
        "day", floor_to_window(col("trigger_start"), SECONDS_PER_DAY)
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_window = preceding_rows.partitionBy("alert_rule").orderBy("day")
    intraday_window = preceding_rows.partitionBy("alert_rule", "day").orderBy(
        "trigger_start"
    )
    daily_max = triggers.groupBy("alert_rule", "day").agg(
        F.max("newest").alias("newest")
    )
    prior_days_max = daily_max.select(
        "alert_rule", "day", F.max("newest").over(prior_days_window).alias("carried")
    )
    max_event_time = greatest("carried", F.max("newest").over(intraday_window))
    return triggers.join(prior_days_max, ["alert_rule", "day"]).select(
        *_TRIGGER_KEYS, max_event_time.alias("clock")
    )
