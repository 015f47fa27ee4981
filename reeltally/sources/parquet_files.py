"""Read and write Parquet folders, and measure the size of data folders in any format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from reeltally.sources.filesystem import check_replaceable
from reeltally.sources.tables import SCHEMAS

SUCCESS_MARKER = "_SUCCESS"

_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def overwrite_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> DataFrame:
    """Overwrite `path` with `df` and return a DataFrame backed by the written files.

    `SUCCESS_MARKER` is created only after all rows are committed.
    """
    check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS)
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_ratings_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ratings from Parquet, optionally selecting a subset of columns."""
    return (
        spark.read.schema(SCHEMAS["ratings"]).parquet(path).select(*(columns or ["*"]))
    )


def get_folder_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with ``n_bytes``, the size of a folder's data files, without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.agg(coalesce(F.sum("length"), lit(0)).alias("n_bytes"))
