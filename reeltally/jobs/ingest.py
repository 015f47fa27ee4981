"""Ingestion of raw exports: cleaning, format conversion, warehouse loads and catalog upserts."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from reeltally.operators.catalog import merge_catalog
from reeltally.operators.cleaning import clean_ratings, get_rejected_lines
from reeltally.operators.events import encode_events
from reeltally.operators.formats import compare_formats, top_movie_groups
from reeltally.operators.totals import row_count
from reeltally.sources import csv_files
from reeltally.sources.parquet_files import (
    read_ratings_parquet,
    overwrite_parquet,
    get_folder_size,
)
from reeltally.sources.tables import SCHEMAS
from reeltally.sources.topics import Topic
from reeltally.sources.versions import VersionStore
from reeltally.sources.warehouse import CSV_VIEW, PARQUET_TABLE, Warehouse

BYTES_PER_MB = 1_000_000


def clean_files(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> DataFrame:
    """Clean raw rating files, write them as headerless CSV for training, and return the result.

    Fails if `target` already exists, unless `replace` is set.
    """
    cleaned = clean_ratings(csv_files.read_raw_ratings(spark, source))
    csv_files.write_cleaned(cleaned, target, replace)
    return csv_files.read_cleaned(spark, target)


def quarantine_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write archived rating lines rejected by cleaning to `target` for auditing."""
    return overwrite_parquet(get_rejected_lines(lines), target)


def csv_to_parquet(
    spark: SparkSession, source: str, target: str, compression: str = "snappy"
) -> DataFrame:
    """Convert rating CSV files with headers to Parquet, keeping all rows. Overwrites `target`."""
    ratings = csv_files.read_ratings_csv(spark, source)
    return overwrite_parquet(ratings, target, compression=compression)


def measure_storage(
    spark: SparkSession, csv_folder: str, parquet_folder: str
) -> DataFrame:
    """Return one row with the Parquet row count, each format's size, and the percentage saved."""
    sizes = row_count(read_ratings_parquet(spark, parquet_folder)).withColumns(
        {
            "csv_mb": get_folder_size(spark, csv_folder).scalar() / BYTES_PER_MB,
            "parquet_mb": get_folder_size(spark, parquet_folder).scalar()
            / BYTES_PER_MB,
        }
    )
    return sizes.withColumn(
        "saving_pct", (1 - try_divide("parquet_mb", "csv_mb")) * 100
    )


def load_warehouse(
    spark: SparkSession, database: str, folder: str, location: str | None = None
) -> DataFrame:
    """Register the rating files in `folder` as a table and load them into a managed Parquet table.

    Returns the row count and top 10 movies of both tables, which must match. The load is idempotent.
    """
    warehouse = Warehouse(spark, database)
    warehouse.create(location)
    warehouse.register_csv(folder)
    warehouse.load_parquet()
    return compare_formats(
        {"csv": warehouse.table(CSV_VIEW), "parquet": warehouse.table(PARQUET_TABLE)}
    )


def benchmark_formats(
    spark: SparkSession, database: str, repeats: int = 2
) -> DataFrame:
    """Benchmark the row count and top-10 queries on a loaded warehouse's CSV and Parquet tables.

    Each timing is the fastest of `repeats` runs, to exclude warm-up overhead. ``n_rows`` is the
    row count of each table.
    """
    warehouse = Warehouse(spark, database)

    def time_query(
        query: Callable[[DataFrame], DataFrame], table: str
    ) -> tuple[float, list]:
        runs = []
        for _ in range(repeats):
            start_time = time.perf_counter()
            result = query(warehouse.table(table)).take(10)
            runs.append((time.perf_counter() - start_time, result))
        return min(runs, key=lambda run: run[0])

    timings = []
    for name, query in {"row_count": row_count, "top_movies": top_movie_groups}.items():
        csv_seconds, csv_result = time_query(query, CSV_VIEW)
        parquet_seconds, parquet_result = time_query(query, PARQUET_TABLE)
        timings.append(
            (name, csv_result == parquet_result, csv_seconds, parquet_seconds)
        )
    schema = "query_name string, same_answer boolean, csv_seconds double, parquet_seconds double"
    speedup = col("csv_seconds") / col("parquet_seconds")
    n_rows = lit(warehouse.table(PARQUET_TABLE).count()).cast("bigint")
    timings_df = spark.createDataFrame(timings, schema)
    return timings_df.withColumns({"speedup": speedup, "n_rows": n_rows})


def publish_ratings(ratings: DataFrame, topic: Topic) -> None:
    """Serialize and publish all rows, including invalid ones, with their original timestamps."""
    topic.publish(encode_events(ratings))


def write_catalog(movies: DataFrame, path: str) -> None:
    """Write `movies` as the latest version of the catalog table at `path`."""
    _open_catalog_table(movies.sparkSession, path).add(
        movies.withColumn("outcome", lit("inserted"))
    )


def upsert_catalog(updates: DataFrame, path: str) -> DataFrame:
    """Upsert `updates` (one row per movie) into the catalog table, and return the new version.

    Readers see the previous version until the merge is complete.
    """
    table = _open_catalog_table(updates.sparkSession, path)
    table.add(merge_catalog(table.latest(), updates))
    return table.latest()


def _open_catalog_table(spark: SparkSession, path: str) -> VersionStore:
    return VersionStore(spark, path, f"{SCHEMAS['movies']}, outcome string")
