"""Rating aggregates by movie release year and decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, when, year

from reeltally.functions.stars import is_rating_in_range
from reeltally.functions.times import to_utc_date
from reeltally.operators.catalog import (
    FIRST_YEAR,
    LAST_YEAR,
    filter_by_release_year,
    with_release_year,
)
from reeltally.operators.totals import rated_movies, roll_up_totals, aggregate_ratings


def year_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the rating count and mean per ``release_year``."""
    per_movie = rated_movies(
        ratings, filter_by_release_year(movies, first_year, last_year)
    )
    return roll_up_totals(per_movie, "release_year").drop("rating_sum")


def decade_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the rating count and mean per ``release_decade``. Boundary decades may be partial."""
    per_movie = rated_movies(
        ratings, filter_by_release_year(movies, first_year, last_year)
    )
    return roll_up_totals(per_movie, "release_decade").drop("rating_sum")


def year_volume(
    ratings: DataFrame,
    movies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the non-cumulative rating count per ``release_year``."""
    return year_ratings(ratings, movies, first_year, last_year).select(
        "release_year", "n_ratings"
    )


def star_distribution(
    ratings: DataFrame,
    movies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each release year's distribution of in-range ratings over ``half_stars`` 1 to 10."""
    half_stars = floor(col("rating") * 2).cast("int").alias("half_stars")
    per_movie = (
        ratings.where(is_rating_in_range()).groupBy("movie_id", half_stars).count()
    )
    with_year = per_movie.join(
        filter_by_release_year(movies, first_year, last_year), "movie_id"
    )
    histogram = with_year.groupBy("release_year", "half_stars").agg(
        F.sum("count").alias("n_ratings")
    )
    year_total = F.sum("n_ratings").over(Window.partitionBy("release_year"))
    return histogram.withColumn("share", col("n_ratings") / year_total)


def ratings_by_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate timestamped ratings by ``movie_age``, the years between release and rating.

    ``avg_shift`` is the mean difference between each rating and its movie's mean. A mean that rises
    with age while the shift doesn't indicates survivorship bias: only good old movies get watched.

    Includes every movie with a release year. Ratings ``before_release`` share one null-age row.
    """
    rating_year = year(to_utc_date(col("ts"))).alias("rating_year")
    yearly_totals = aggregate_ratings(
        ratings.where(col("ts").isNotNull()), "movie_id", rating_year
    )
    movies_with_year = with_release_year(movies).where(col("release_year").isNotNull())
    joined = yearly_totals.where(col("n_ratings") > 0).join(
        movies_with_year, "movie_id"
    )
    movie_window = Window.partitionBy("movie_id")
    age = col("rating_year") - col("release_year")
    with_age = joined.withColumns(
        {
            "movie_age": when(age >= 0, age),
            "before_release": age < 0,
            "movie_avg": F.sum("rating_sum").over(movie_window)
            / F.sum("n_ratings").over(movie_window),
        }
    )
    n_ratings = F.sum("n_ratings")
    residual_sum = col("rating_sum") - col("n_ratings") * col("movie_avg")
    return with_age.groupBy("movie_age", "before_release").agg(
        count_distinct("movie_id").alias("n_movies"),
        n_ratings.alias("n_ratings"),
        (F.sum("rating_sum") / n_ratings).alias("avg_rating"),
        (F.sum(residual_sum) / n_ratings).alias("avg_shift"),
    )
