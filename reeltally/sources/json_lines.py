"""Read and write metadata as JSON Lines: one document per line, tagged with its movie id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.functions.json_fields import extract_json_fields, append_integer_field
from reeltally.sources.filesystem import check_replaceable


def body_with_movie_id() -> Column:
    """Return ``body`` as single-line JSON with ``movie_id`` appended as the last field."""
    return append_integer_field(col("body"), "movie_id", col("movie_id"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each row's ``body`` (a JSON object) tagged with its ``movie_id``, overwriting `path`."""
    check_replaceable(documents.sparkSession, path)
    documents.select(body_with_movie_id()).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``movie_id`` and tagged ``body`` of each line written by `write_documents`."""
    lines = spark.read.text(path).toDF("body")
    return lines.select(extract_json_fields(col("body"), "movie_id: bigint"), "body")
