"""Validate and clean ratings. No other operator cleans its input implicitly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from reeltally.functions.csv_fields import is_blank
from reeltally.functions.stars import (
    MAX_RATING,
    MIN_RATING,
    finite_rating,
    is_rating_in_range,
)
from reeltally.sources.csv_files import RATINGS_CSV


def is_valid_rating(lo: float = MIN_RATING, hi: float = MAX_RATING) -> Column:
    """Return a predicate for rows with both ids and an in-range rating. Timestamps are ignored."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & is_rating_in_range(lo, hi)
    )


def clean_ratings(
    ratings: DataFrame,
    lo: float = MIN_RATING,
    hi: float = MAX_RATING,
    keep_ts: bool = False,
) -> DataFrame:
    """Return valid rows, keeping duplicates, null timestamps and ratings between half stars."""
    columns = ["user_id", "movie_id", "rating"] + (["ts"] if keep_ts else [])
    return ratings.where(is_valid_rating(lo, hi)).select(*columns)


def get_rejected_lines(
    lines: DataFrame, lo: float = MIN_RATING, hi: float = MAX_RATING
) -> DataFrame:
    """Return the raw lines rejected by cleaning, each with the first matching ``reason``."""
    reason = (
        when(is_blank(col("line_text")), "blank")
        .when(col("line_text") == RATINGS_CSV.header, "header")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("movie_id").isNull(), "bad_movie")
        .when(col("rating").isNull(), "bad_rating")
        .when(~is_rating_in_range(lo, hi), "off_scale")
    )
    with_reason = RATINGS_CSV.parse(lines).select(
        *lines.columns, reason.alias("reason")
    )
    return with_reason.where(col("reason").isNotNull())


def profile_data_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, users, movies and each data quality issue."""
    rating = finite_rating()
    issue_conditions = {
        "n_no_ts": col("ts").isNull(),
        "n_no_rating": rating.isNull(),
        "n_off_scale": rating.isNotNull() & ~is_rating_in_range(),
    }
    pair_counts = ratings.groupBy("user_id", "movie_id").agg(
        count("*").alias("n_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )
    n_rows = col("n_rows")
    has_user = col("user_id").isNotNull()
    has_movie = col("movie_id").isNotNull()
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *[F.sum(name).alias(name) for name in ["n_rows", *issue_conditions]],
        F.sum(when(~has_user, n_rows)).alias("n_no_user"),
        F.sum(when(has_user & has_movie, n_rows - 1)).alias("n_repeated_pairs"),
    )
    catalog_ids = movies.select("movie_id", lit(True).alias("listed"))
    counts = movie_counts.join(catalog_ids, "movie_id", "left").agg(
        _sum_or_zero(n_rows).alias("n_rows"),
        count("movie_id").alias("n_movies"),
        _sum_or_zero("n_no_user").alias("n_no_user"),
        _sum_or_zero(when(~has_movie, n_rows)).alias("n_no_movie"),
        *[
            _sum_or_zero(name).alias(name)
            for name in [*issue_conditions, "n_repeated_pairs"]
        ],
        _sum_or_zero(when(has_movie & col("listed").isNull(), n_rows)).alias(
            "n_unlisted"
        ),
    )
    n_users = ratings.agg(count_distinct("user_id")).scalar()
    return counts.select("n_rows", n_users.alias("n_users"), *counts.columns[1:])


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
