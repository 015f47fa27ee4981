"""Store a corpus as one stream of token ids, in grammar-compressed shards with random access.

Each task writes one file of consecutive shards. A Parquet index records each shard's location and
token range, so readers can parallelize by shard rather than by file.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from reeltally.llm.documents import TILE_BYTES, broadcast_model, sanitize_text
from reeltally.llm.kernels.arrays import Ragged
from reeltally.llm.kernels.byte_bpe import ByteBpe
from reeltally.llm.kernels.files import create, batch_by_size, open_file
from reeltally.llm.kernels.grammar import compress
from reeltally.llm.kernels.shard_format import Shard, serialize_shard, deserialize_shard
from reeltally.llm.vocabularies import load_byte_bpe
from reeltally.sources.filesystem import qualify_path, join_path, is_empty
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.scratch import Workspace

_INDEX_FOLDER = "index"
_INDEX_SCHEMA = (
    "file string, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"
)

_SHARDS_PER_TASK = 64


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize `docs` into a new folder in ascending ``doc_id`` order and return the shard index.

    `end_id` is appended to every document, so null or empty text yields only that token. Documents
    are never split: a shard is closed after the document that brings it to `shard_tokens`. Null ids
    sort first, and rows with duplicate ids are all kept, in a deterministic order. Empty input
    produces no shards.

    The index contains each shard's ``file``, ``offset`` and ``n_bytes``, plus its ``start`` and
    ``n_tokens`` in the token stream.
    """
    spark = docs.sparkSession
    if not is_empty(spark, folder):
        raise FileExistsError(f"Won't write shards into {folder}: it isn't empty")
    write_partition = partial(
        _write_file,
        folder=qualify_path(spark, folder),
        bpe=broadcast_model(spark, load_byte_bpe(tokenizer_path)),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    sort_keys = ["doc_id", "text_hash"]
    partitioned = texts.withColumn("text_hash", xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    with Workspace() as workspace:
        shards = workspace.store(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _INDEX_SCHEMA
            )
        )
        return overwrite_parquet(
            _with_global_offsets(shards), join_path(folder, _INDEX_FOLDER)
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a folder as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents. Token ids, including the end id,
    are packed as little-endian unsigned 32-bit integers, the format training data loaders expect.
    """
    shards = _repartition_shards(_read_index(spark, folder))
    read_partition = partial(_read_documents, folder=qualify_path(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range [`start`, `stop`) as ``start`` and packed ``token_ids`` per shard.

    Only overlapping shards are opened, and only the grammar rules covering the range are expanded.
    """
    overlap_start = greatest("start", lit(start))
    overlap_end = least(col("start") + col("n_tokens"), lit(stop))
    shards = (
        _read_index(spark, folder)
        .where(overlap_start < overlap_end)
        .withColumns({"first": overlap_start, "end": overlap_end})
    )
    read_partition = partial(_read_ranges, folder=qualify_path(spark, folder))
    return _repartition_shards(shards).mapInArrow(
        read_partition, "start bigint, token_ids binary"
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(join_path(folder, _INDEX_FOLDER))


def _repartition_shards(shards: DataFrame) -> DataFrame:
    """Repartition the index, since Spark can't tell that its tiny rows are expensive to process."""
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    n_shards = shards.count()
    n_partitions = max(1, min(n_shards, 2 * parallelism), n_shards // _SHARDS_PER_TASK)
    return shards.repartition(n_partitions, "file", "offset")


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Make per-file token offsets global. The unpartitioned window has only one row per file."""
    file_totals = shards.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("file")) - col("total")
    joined = shards.join(file_totals.select("file", base_offset.alias("base")), "file")
    return joined.withColumn("start", col("start") + col("base")).drop("base")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    bpe: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    shards = _build_shards(
        _tokenize_documents(batches, bpe.value, end_id), shard_tokens
    )
    shard = next(shards, None)
    if shard is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08}.tokens"
    start = 0
    with create(f"{folder}/{filename}") as file:
        while shard is not None:
            n_tokens, offset = int(shard.n_tokens.sum()), file.tell()
            location = {
                "file": filename,
                "offset": offset,
                "n_bytes": file.write(serialize_shard(shard)),
            }
            yield pa.RecordBatch.from_pylist(
                [location | {"start": start, "n_tokens": n_tokens}]
            )
            shard, start = next(shards, None), start + n_tokens


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe, end_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for rows, texts in Ragged.of_bytes(batch["text"]).tiles(4 * TILE_BYTES):
            token_ids = bpe.encode(texts)
            terminated_ids = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
            doc_ids = batch["doc_id"][rows].to_pylist()
            yield from zip(
                doc_ids, Ragged.of_lengths(terminated_ids, token_ids.lengths + 1)
            )


def _build_shards(documents: Iterator[tuple], shard_tokens: int) -> Iterator[Shard]:
    for batch in batch_by_size(
        documents, lambda document: len(document[1]), shard_tokens
    ):
        doc_ids, tokens = zip(*batch)
        n_tokens = np.array([len(token_ids) for token_ids in tokens])
        yield Shard(
            pa.array(doc_ids, pa.int64()), n_tokens, compress(np.concatenate(tokens))
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, Shard]]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            yield entry, deserialize_shard(
                file.read_at(entry["n_bytes"], entry["offset"])
            )


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry, shard in _read_shards(batches, folder):
        token_ids = Ragged.of_lengths(
            shard.grammar.expand(0, shard.n_tokens.sum()), shard.n_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + token_ids.offsets[:-1],
                "n_tokens": shard.n_tokens,
                "token_ids": token_ids.to_binary().cast(pa.binary()),
            }
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry, shard in _read_shards(batches, folder):
        token_ids = shard.grammar.expand(
            entry["first"] - entry["start"], entry["end"] - entry["start"]
        )
        yield pa.record_batch(
            {"start": [entry["first"]], "token_ids": [token_ids.tobytes()]}
        )
