"""Schemas, paths and readers for the service's input tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.filesystem import join_path

_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
_MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, arrived_at timestamp, payload string"
)

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating float, ts bigint",
    "rating_lines": _LINE_SCHEMA,
    "rating_messages": _MESSAGE_SCHEMA,
    "misdated_messages": _MESSAGE_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "movie_lines": _LINE_SCHEMA,
    "movie_links": "movie_id bigint, registry_id string, external_id string",
    "link_lines": _LINE_SCHEMA,
    "metadata_responses": (
        "response_id bigint, external_id string, fetched_at timestamp, http_status int, body string"
    ),
    "recommendation_requests": "request_id bigint, user_id bigint, requested_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file or folder named ``<name>.parquet``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
