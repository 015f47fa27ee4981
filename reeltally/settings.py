"""Session settings that limit the data size of a single task or broadcast.

They only affect how work is partitioned. Rows are never dropped to meet these limits.
"""

from pyspark.sql import SparkSession

MAX_ROWS_PER_KEY = "spark.reeltally.maxRowsPerKey"
SEARCH_BLOCK_SIZE = "spark.reeltally.searchBlockSize"


def max_rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key, such as a user or movie, is sharded across tasks."""
    return _get_positive_setting(spark, MAX_ROWS_PER_KEY, default=8_000_000)


def search_block_size(spark: SparkSession) -> int:
    """Return the number of vectors per broadcast or task in a similarity search."""
    return _get_positive_setting(spark, SEARCH_BLOCK_SIZE, default=65_536)


def _get_positive_setting(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value
