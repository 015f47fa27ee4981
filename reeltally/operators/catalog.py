"""Movie catalog transformations: release years, genres, and upserts from newer exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, posexplode, struct, when

from reeltally.functions.titles import (
    NO_GENRES,
    floor_to_decade,
    split_genres,
    extract_release_year,
)
from reeltally.sources.csv_files import MOVIES_CSV
from reeltally.sources.line_archive import filter_data_lines

# Inclusive range of release years covered by reports.
FIRST_YEAR = 1920
LAST_YEAR = 2015


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year`` and ``release_decade`` from the title, or nulls if it has no year."""
    with_year = movies.withColumn("release_year", extract_release_year(col("title")))
    return with_year.withColumn("release_decade", floor_to_decade(col("release_year")))


def filter_by_release_year(
    movies: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Apply `with_release_year` and keep movies released in the given inclusive year range."""
    return with_release_year(movies).where(
        col("release_year").between(first_year, last_year)
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per listed ``genre``, with its 1-based list position as ``genre_no``."""
    genre_columns = posexplode(split_genres(col("genres"))).alias("genre_no", "genre")
    exploded = (
        movies.select("*", genre_columns)
        .drop("genres")
        .where(col("genre") != NO_GENRES)
    )
    return exploded.withColumn("genre_no", col("genre_no") + 1)


def get_latest_entries(lines: DataFrame) -> DataFrame:
    """Parse an archived catalog export and deduplicate by movie, keeping the last line."""
    entries = MOVIES_CSV.parse(filter_data_lines(lines)).where(
        col("movie_id").isNotNull()
    )
    latest = max_by(struct("title", "genres"), "line_id")
    return (
        entries.groupBy("movie_id")
        .agg(latest.alias("entry"))
        .select("movie_id", "entry.*")
    )


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per movie) into `catalog` and add each movie's ``outcome``.

    Updates overwrite title and genres, even with nulls. Movies are never deleted.
    """
    entry = struct("title", "genres")
    joined = catalog.select("movie_id", entry.alias("old")).join(
        updates.select("movie_id", entry.alias("new")), "movie_id", "full"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "movie_id", coalesce(new, old).alias("entry"), outcome.alias("outcome")
    )
    return merged.select("movie_id", "entry.*", "outcome")
