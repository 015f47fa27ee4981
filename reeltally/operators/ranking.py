"""Global and per-group top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top `k` rows with a 1-based ``rank_no``. Each task emits at most `k` rows."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("rank_no"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)
