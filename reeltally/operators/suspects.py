"""Identify users involved in rating bursts and recompute movie means without suspect ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from reeltally.functions.stars import finite_rating
from reeltally.functions.times import floor_to_window, to_utc_date
from reeltally.operators.alerts import USER_FLOOD, AlertRule, window_alerts
from reeltally.operators.bursts import DEFAULT_BURST_RULE, BurstRule
from reeltally.operators.components import find_connected_components
from reeltally.operators.joins import join_lookup
from reeltally.sources.scratch import materialize

_BURST_KEYS = ["movie_id", "rating_date"]


def count_low_ratings(
    ratings: DataFrame, bursts: DataFrame, max_stars: float = 1.0
) -> DataFrame:
    """Count the ratings of at most `max_stars` per burst and user, as ``n_low``."""
    low_ratings = ratings.where(
        col("user_id").isNotNull() & (finite_rating() <= max_stars)
    )
    with_date = low_ratings.select(
        "movie_id", to_utc_date(col("ts")).alias("rating_date"), "user_id"
    )
    burst_ratings = join_lookup(
        with_date, materialize(bursts.select(*_BURST_KEYS)), _BURST_KEYS, "left_semi"
    )
    return burst_ratings.groupBy(*_BURST_KEYS, "user_id").agg(count("*").alias("n_low"))


def find_burst_participants(
    ratings: DataFrame, bursts: DataFrame, max_stars: float = 1.0
) -> DataFrame:
    """Extend `count_low_ratings` with each user's row count and a first-active-day flag."""
    user_stats = ratings.groupBy("user_id").agg(
        count("*").alias("n_user_rows"), to_utc_date(F.min("ts")).alias("first_date")
    )
    low_rating_counts = materialize(count_low_ratings(ratings, bursts, max_stars))
    participants = join_lookup(low_rating_counts, user_stats, ["user_id"])
    is_first_day = (col("first_date") == col("rating_date")).alias("is_first_day")
    return participants.select(
        *_BURST_KEYS, "user_id", "n_low", "n_user_rows", is_first_day
    )


def find_abuse_rings(
    ratings: DataFrame, bursts: DataFrame, max_stars: float = 1.0
) -> DataFrame:
    """Group the users from `count_low_ratings` into rings: components connected by shared bursts.

    To avoid generating user pairs, each burst is represented by its lowest user id (its anchor).
    Each user links the anchors of their bursts, so the graph has at most one node per burst.
    """
    participants = materialize(
        count_low_ratings(ratings, bursts, max_stars).drop("n_low")
    )
    anchors = participants.groupBy(*_BURST_KEYS).agg(F.min("user_id").alias("anchor"))
    user_anchors = join_lookup(participants, anchors, _BURST_KEYS).select(
        "user_id", "anchor"
    )
    user_nodes = materialize(
        user_anchors.groupBy("user_id").agg(
            count("*").alias("n_bursts"), F.min("anchor").alias("node")
        )
    )
    edges = join_lookup(
        user_anchors, user_nodes, ["user_id"], key_source=participants
    ).select("anchor", "node")
    members = join_lookup(
        user_nodes, find_connected_components(edges), ["node"], "left"
    ).select("user_id", "n_bursts", coalesce("root", "node").alias("ring_id"))
    ring_sizes = materialize(
        members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    )
    with_ring_size = join_lookup(members, ring_sizes, ["ring_id"])
    return with_ring_size.select("user_id", "n_bursts", "ring_id", "ring_size")


def adjusted_movie_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    burst_rule: BurstRule = DEFAULT_BURST_RULE,
    flood_rule: AlertRule = USER_FLOOD,
) -> DataFrame:
    """Return each rated catalog movie's mean and ``adjusted_avg``, which excludes suspect ratings.

    A rating is suspect if it falls on a burst day for its movie or in a flood window for its user.
    """
    daily_totals = _daily_totals_with_and_without_floods(ratings, flood_rule)
    movie_window = Window.partitionBy("movie_id")
    with_averages = daily_totals.withColumns(
        {
            "day_avg": col("rating_sum") / col("n_ratings"),
            "movie_avg": F.sum("rating_sum").over(movie_window)
            / F.sum("n_ratings").over(movie_window),
        }
    )
    is_burst = col("rating_date").isNotNull() & burst_rule.holds()
    adjusted_count = F.sum(when(is_burst, 0).otherwise(col("n_calm")))
    adjusted_sum = F.sum(when(~is_burst, col("calm_sum")))
    totals = with_averages.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        (F.sum("n_ratings") - adjusted_count).alias("n_suspect"),
        try_divide(adjusted_sum, adjusted_count).alias("adjusted_avg"),
    )
    return totals.join(movies.select("movie_id"), "movie_id")


def _daily_totals_with_and_without_floods(
    ratings: DataFrame, flood_rule: AlertRule
) -> DataFrame:
    """Count and sum all ratings and non-flood ratings per movie and date, including null dates."""
    flood_windows = window_alerts(ratings, flood_rule).select(
        col("subject_id").alias(flood_rule.subject),
        "window_start",
        lit(True).alias("in_flood"),
    )
    rating = finite_rating()
    finite_ratings = ratings.where(rating.isNotNull()).withColumn(
        "window_start", floor_to_window(col("ts"), flood_rule.window_seconds)
    )
    flagged = join_lookup(
        finite_ratings,
        materialize(flood_windows),
        [flood_rule.subject, "window_start"],
        "left",
    )
    non_flood_rating = when(col("in_flood").isNull(), rating)
    return flagged.groupBy("movie_id", to_utc_date(col("ts")).alias("rating_date")).agg(
        count(rating).alias("n_ratings"),
        F.sum(rating).alias("rating_sum"),
        count(non_flood_rating).alias("n_calm"),
        F.sum(non_flood_rating).alias("calm_sum"),
    )
