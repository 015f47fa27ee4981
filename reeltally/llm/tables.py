"""Schemas and helpers for the corpus tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reeltally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def assign_fold(n_folds: int) -> Column:
    """Assign a fold by the CRC-32 of ``doc_id`` as a string, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
