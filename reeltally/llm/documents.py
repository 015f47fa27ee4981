"""Helpers for applying kernels to a DataFrame's text column and deriving row keys."""

import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from reeltally.llm.kernels.arrays import Ragged

# Kernels receive whole texts in tiles of about this many bytes, which bounds memory usage.
TILE_BYTES = 1 << 20

# Processing cost of a row holding a document's text or shingles, relative to a numeric row.
DOCUMENT_OVERHEAD_BYTES = 100

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[Ragged], pa.Array]


class _PortablePickle:
    """Wrapper that unpickles to the original value, even where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. A Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def apply_text_kernel(
    spark: SparkSession,
    kernel: TextKernel,
    return_type: str,
    tile_bytes: int = TILE_BYTES,
) -> Column:
    """Apply `kernel` to the ``text`` column as an Arrow UDF with the SQL type `return_type`.

    Spark's default batches would hold tens of megabytes of text, copied several times per task, so
    this lowers the session's Arrow batch size unless it is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * TILE_BYTES)
    broadcast_kernel = broadcast_model(spark, kernel)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in Ragged.of_bytes(batch).tiles(tile_bytes):
                yield broadcast_kernel.value(texts)

    return arrow_udf(apply_kernel, return_type)(sanitize_text())


def map_documents(
    docs: DataFrame, kernel: TextKernel, schema: str, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Apply `kernel` without a shuffle, returning ``doc_id`` and the struct fields in `schema`."""
    result = apply_text_kernel(docs.sparkSession, kernel, schema, tile_bytes)
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def digest(content: Column) -> Column:
    """Return the SHA-256 hash of a text or payload, truncated to 128 bits."""
    return unhex(substring(sha2(content, 256), 1, 32))


def row_key(text_digest: Column) -> Column:
    """Return a non-null binary key shared only by rows with the same id and text."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return concat(text_digest, doc_id.cast("binary"))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a uniquely named `row_key` column, and return the DataFrame and the column name."""
    column_name = f"row_key_{uuid.uuid4().hex}"
    return docs.withColumn(column_name, row_key(digest(sanitize_text()))), column_name
