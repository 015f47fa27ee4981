"""Reporting queries that aggregate ratings by movie, genre and release year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from reeltally.jobs.reports import write_genre_year_report
from reeltally.operators import catalog, genres, release_years, totals
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.tables import read_table, read_tables


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year and decade from its title."""
    return catalog.with_release_year(read_table(spark, data_dir, "movies")).drop(
        "genres"
    )


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per movie and listed genre."""
    return catalog.explode_genres(read_table(spark, data_dir, "movies")).drop("title")


def movie_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's all-time rating count, sum and mean."""
    return totals.movie_totals(read_table(spark, data_dir, "ratings"))


def movie_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's daily rating count and mean."""
    return totals.movie_daily_totals(read_table(spark, data_dir, "ratings"))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 movies with the highest mean rating."""
    return totals.top_movies(read_table(spark, data_dir, "ratings"))


def genre_year_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of rating count and mean by genre, release year and decade."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return write_genre_year_report(
        ratings, movies, create_scratch_folder(spark, "report")
    ).drop("display_avg")


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres sorted by mean rating in descending order."""
    genre_stats = genres.genre_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return genre_stats.orderBy(desc("avg_rating"), "genre")


def year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per release year."""
    return release_years.year_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per release decade."""
    return release_years.decade_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per release year."""
    return release_years.year_volume(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating by the year the ratings were submitted."""
    return genres.genre_yearly_trend(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, mean and standard deviation per genre to tell mass-market from niche genres."""
    return genres.genre_audience(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade."""
    return genres.genre_decade_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's 10 highest-rated movies among those with at least 30 ratings."""
    return genres.top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def release_year_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of star ratings for each release year."""
    return release_years.star_distribution(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def ratings_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie age to distinguish age effects from survivorship bias."""
    return release_years.ratings_by_age(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
