"""Ingestion queries: cleaning, format conversion, warehouse loads, catalog updates, publishing."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import ingest
from reeltally.operators import catalog, cleaning
from reeltally.operators.events import EVENT_COLUMNS, decode_events
from reeltally.plans.inputs import (
    extract_catalog_files,
    extract_link_files,
    extract_rating_files,
)
from reeltally.session import run_concurrently
from reeltally.sources import csv_files
from reeltally.sources.filesystem import join_path
from reeltally.sources.line_archive import write_raw_lines
from reeltally.sources.scratch import materialize, create_scratch_folder
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.topics import FolderTopic
from reeltally.sources.warehouse import scratch_database


def clean_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete, in-range ratings from the raw files for training and return them."""
    output_path = join_path(create_scratch_folder(spark, "cleaned"), "ratings")
    return ingest.clean_files(spark, extract_rating_files(spark, data_dir), output_path)


def quarantine_rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines rejected by cleaning, with their source location and reason."""
    lines = read_table(spark, data_dir, "rating_lines")
    return ingest.quarantine_lines(lines, create_scratch_folder(spark, "quarantine"))


def csv_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw CSV files to typed Parquet without cleaning them."""
    raw_path = extract_rating_files(spark, data_dir)
    return ingest.csv_to_parquet(
        spark, raw_path, create_scratch_folder(spark, "parquet")
    )


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of a byte-exact copy of the raw files with that of their Parquet copy."""
    lines = read_table(spark, data_dir, "rating_lines")
    root = create_scratch_folder(spark, "footprint")
    csv_path = join_path(root, "csv")
    parquet_path = join_path(root, "parquet")
    run_concurrently(
        spark,
        lambda: write_raw_lines(lines, csv_path),
        lambda: ingest.csv_to_parquet(
            spark, extract_rating_files(spark, data_dir), parquet_path
        ),
    )
    return ingest.measure_storage(spark, csv_path, parquet_path)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV and Parquet warehouse tables and return each one's row count and top 10 movies."""
    raw_path = extract_rating_files(spark, data_dir)
    with scratch_database(spark) as database:
        return materialize(ingest.load_warehouse(spark, database, raw_path))


def format_query_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the row count and top 10 queries, reporting seconds per table and Parquet speedup."""
    raw_path = extract_rating_files(spark, data_dir)
    with scratch_database(spark) as database:
        ingest.load_warehouse(spark, database, raw_path)
        return ingest.benchmark_formats(spark, database)


def clean_ratings_keep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the typed rating history, including timestamps."""
    return cleaning.clean_ratings(read_table(spark, data_dir, "ratings"), keep_ts=True)


def ratings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users, movies and each type of data quality issue in the rating history."""
    return cleaning.profile_data_quality(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def publish_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating history to a topic, then read back and decode the messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"), "text")
    ingest.publish_ratings(read_table(spark, data_dir, "ratings"), topic)
    return decode_events(topic.read(spark)).select("payload", *EVENT_COLUMNS)


def read_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the catalog CSV export."""
    return csv_files.read_movies_csv(spark, extract_catalog_files(spark, data_dir))


def read_movie_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the links CSV export, preserving leading zeros."""
    return csv_files.read_links_csv(spark, extract_link_files(spark, data_dir))


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer export into the stored catalog and return the result."""
    movies, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    catalog_path = create_scratch_folder(spark, "catalog")
    ingest.write_catalog(movies, catalog_path)
    return ingest.upsert_catalog(catalog.get_latest_entries(lines), catalog_path)
