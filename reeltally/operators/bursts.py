"""Detect rating-drop bursts: days when a well-rated movie received many unusually low ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide

from reeltally.functions.times import to_utc_date
from reeltally.operators.ranking import top_k
from reeltally.operators.totals import (
    movie_daily_totals,
    rated_movies,
    aggregate_ratings,
)


@dataclass(frozen=True)
class BurstRule:
    """Burst thresholds for daily rating count, all-time movie mean, and drop below that mean."""

    min_ratings: int = 30
    min_movie_avg: float = 3.3
    min_drop: float = 0.8

    def holds(self) -> Column:
        """Return the burst predicate over ``n_ratings``, ``day_avg`` and ``movie_avg``."""
        return (
            (col("n_ratings") >= self.min_ratings)
            & (col("movie_avg") >= self.min_movie_avg)
            & (deviation() >= self.min_drop)
        )


DEFAULT_BURST_RULE = BurstRule()


def deviation() -> Column:
    """Return the movie's all-time mean rating minus its daily mean."""
    return col("movie_avg") - col("day_avg")


def burst_score() -> Column:
    """Return the deviation weighted by the day's rating count."""
    return col("n_ratings") * deviation()


def movie_baselines(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``title``, ``movie_avg`` and ``movie_count`` for each rated movie in the catalog."""
    return rated_movies(ratings, movies).select(
        "movie_id",
        "title",
        col("avg_rating").alias("movie_avg"),
        col("n_ratings").alias("movie_count"),
    )


def detect_rating_drop_bursts(
    ratings: DataFrame, movies: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Find all bursts for movies in the catalog. The baseline includes the day being evaluated.

    The baseline is aggregated from daily totals, where undated ratings form a null-date group.
    """
    rating_date = to_utc_date(col("ts")).alias("rating_date")
    movie_window = Window.partitionBy("movie_id")
    daily_totals = aggregate_ratings(
        ratings.where(col("movie_id").isNotNull()), "movie_id", rating_date
    )
    movie_count = F.sum("n_ratings").over(movie_window)
    with_baselines = daily_totals.withColumns(
        {
            "day_avg": col("avg_rating"),
            "movie_count": movie_count,
            "movie_avg": try_divide(
                F.sum("rating_sum").over(movie_window), movie_count
            ),
        }
    )
    bursts = with_baselines.where(col("rating_date").isNotNull() & rule.holds())
    return bursts.join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id",
        "rating_date",
        "title",
        "n_ratings",
        "day_avg",
        "movie_avg",
        deviation().alias("deviation"),
        (col("n_ratings") / col("movie_count")).alias("share"),
        burst_score().alias("score"),
    )


def top_bursts(bursts: DataFrame, k: int = 12) -> DataFrame:
    """Return the top `k` bursts by score, breaking ties by lowest movie id, then earliest date."""
    return top_k(bursts, k, [desc("score"), "movie_id", "rating_date"])


def burst_timeline(ratings: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return the full daily history of the movie with the highest-scoring burst.

    The result is empty if there are no bursts. The movie id is collected first so that the filter
    can be pushed down to the scan.
    """
    movie_id, title = top_bursts(bursts, k=1).select("movie_id", "title").first() or (
        None,
        None,
    )
    daily_totals = movie_daily_totals(ratings.where(col("movie_id") == lit(movie_id)))
    timeline = daily_totals.withColumn("title", lit(title).cast("string"))
    return timeline.select("movie_id", "title", "rating_date", "n_ratings", "day_avg")
