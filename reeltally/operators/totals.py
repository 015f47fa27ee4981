"""Rating counts, sums and means per movie and per day.

Only finite ratings are counted, including out-of-range values and duplicates. Reports pre-aggregate
the history to these totals before joining, and roll up sums to avoid averaging averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    try_divide,
)

from reeltally.functions.stars import finite_rating
from reeltally.functions.times import to_utc_date
from reeltally.operators.ranking import top_k


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``n_ratings``, ``rating_sum`` and ``avg_rating`` per key; 0, 0 and null if unrated."""
    rating = finite_rating()
    totals = ratings.groupBy(*keys).agg(
        count(rating).alias("n_ratings"),
        coalesce(F.sum(rating), lit(0.0)).alias("rating_sum"),
    )
    return _with_avg_rating(totals)


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the output of `aggregate_ratings` to coarser grouping keys."""
    sums = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
    return _with_avg_rating(totals.groupBy(*keys).agg(*sums))


def row_count(rows: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``n_rows``."""
    return rows.agg(count("*").alias("n_rows"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return all-time totals per movie, including movies missing from the catalog."""
    return aggregate_ratings(ratings.where(col("movie_id").isNotNull()), "movie_id")


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rows of `movies` that have at least one rating, with their all-time totals."""
    return movie_totals(ratings).where(col("n_ratings") > 0).join(movies, "movie_id")


def movie_daily_totals(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``day_avg`` for each movie and UTC date present in `ratings`."""
    valid_ratings = ratings.where(col("movie_id").isNotNull() & col("ts").isNotNull())
    daily_totals = aggregate_ratings(
        valid_ratings, "movie_id", to_utc_date(col("ts")).alias("rating_date")
    )
    return daily_totals.select(
        "movie_id", "rating_date", "n_ratings", col("avg_rating").alias("day_avg")
    )


def top_k_by_avg_rating(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` movies in `totals` by mean. Ties go to the lower id; nulls sort last."""
    order_by = [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id")]
    return top_k(totals.select("movie_id", "avg_rating", "n_ratings"), k, order_by)


def top_movies(ratings: DataFrame, k: int = 10, min_ratings: int = 1) -> DataFrame:
    """Return the `k` movies with the highest mean. By default one rating is enough to qualify."""
    return top_k_by_avg_rating(
        movie_totals(ratings).where(col("n_ratings") >= min_ratings), k
    )


def _with_avg_rating(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_rating", try_divide("rating_sum", "n_ratings"))
