"""Archive crawled pages as WARC files, each with its own compression dictionary."""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.documents import DOCUMENT_OVERHEAD_BYTES, TILE_BYTES, digest
from reeltally.llm.kernels.files import create, batch_by_size, open_file
from reeltally.llm.kernels.warc_format import (
    serialize_record,
    open_archive,
    parse_records,
    start_archive,
)
from reeltally.operators.joins import join_lookup
from reeltally.sources.filesystem import qualify_path, join_path, exists, is_empty
from reeltally.sources.parquet_files import SUCCESS_MARKER, overwrite_parquet
from reeltally.sources.scratch import Workspace

_INDEX_FOLDER = "index"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcSettings:
    """WARC writer settings. Each archive's dictionary uses its first `sample_bytes` of records.

    A task rolls over to a new archive once the current one reaches `archive_bytes`. Payloads
    shorter than `min_revisit_bytes` are never deduplicated.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 1 << 30
    sample_bytes: int = 4 << 20
    dictionary_bytes: int = 112_640
    level: int = 3


DEFAULT_SETTINGS = WarcSettings()


def write_warc(
    pages: DataFrame,
    folder: str,
    settings: WarcSettings = DEFAULT_SETTINGS,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `pages` (``page_id``, ``url``, ``html``) in a new folder and return its index.

    Each row becomes one record, timestamped with `captured_at` (default: now). The payload is the
    UTF-8 HTML, or empty if that is null. Identical payloads are deduplicated: the page with the
    lowest id is written as a response record and the others as revisit records referring to it.
    Duplicates of that lowest-id row and rows with a null id are also written as responses. A
    missing URL is written as ``urn:page:<id>``. Empty input produces an index but no archives.
    """
    spark = pages.sparkSession
    if not is_empty(spark, folder):
        raise FileExistsError(f"Won't write archives into {folder}: it isn't empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives,
        folder=qualify_path(spark, folder),
        settings=settings,
        date=date,
    )
    with Workspace() as workspace:
        records = _with_revisit_targets(pages, settings.min_revisit_bytes, workspace)
        # Sort deterministically so that a retried task writes identical files.
        sorted_records = records.sortWithinPartitions("page_id", "url", "digest")
        index = sorted_records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        return overwrite_parquet(index, join_path(folder, _INDEX_FOLDER))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations: ``page_id``, ``file``, ``offset`` and ``n_bytes``."""
    _check_complete(spark, folder)
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        join_path(folder, _INDEX_FOLDER)
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and verify all records from the archives that `write_warc` wrote to a folder.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to``, ``url`` and ``payload``. A revisit record has the size and
    digest of the referenced payload, and a null ``payload``.
    """
    _check_complete(spark, folder)
    archives = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.zst")
    return archives.select("path").mapInArrow(
        _stream_archives, from_arrow_schema(_RECORDS_SCHEMA)
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given `read_index` rows without decompressing any others."""
    archive_path = concat(
        lit(qualify_path(index.sparkSession, folder) + "/"), "file"
    ).alias("path")
    locations = index.select(archive_path, "offset", "n_bytes").sortWithinPartitions(
        "path", "offset"
    )
    return locations.mapInArrow(_fetch_frames, from_arrow_schema(_RECORDS_SCHEMA))


def _check_complete(spark: SparkSession, folder: str) -> None:
    if not exists(spark, join_path(folder, _INDEX_FOLDER, SUCCESS_MARKER)):
        raise FileNotFoundError(f"{folder} holds no finished set of archives")


def _with_revisit_targets(
    pages: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each page's payload and, for revisits, the id and URL of the original page."""
    payloads = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", digest(col("payload")))
    page_metadata = workspace.store(
        payloads.withColumn("n_bytes", length("payload")).drop("payload")
    )
    originals = workspace.store(
        page_metadata.where(
            col("page_id").isNotNull() & (col("n_bytes") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where(col("n_pages") > 1)
    )
    joined = join_lookup(
        payloads, originals, ["digest"], "left", page_metadata, DOCUMENT_OVERHEAD_BYTES
    )
    original_id = col("original.page_id")
    return joined.select(
        *payloads.columns,
        when(col("page_id") > original_id, original_id).alias("refers_to"),
        col("original.url").alias("refers_to_url"),
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, settings: WarcSettings, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    records = ((page["page_id"], serialize_record(page, date)) for page in pages)
    chunks = batch_by_size(
        records, lambda record: len(record[1]), settings.sample_bytes
    )
    for archive_no, sample in enumerate(chunks):
        filename = f"part-{TaskContext.get().partitionId():05}-{archive_no:03}.warc.zst"
        leading_frame, compressor = start_archive(
            [record for _, record in sample], settings.dictionary_bytes, settings.level
        )
        with create(f"{folder}/{filename}") as archive:
            archive.write(leading_frame)
            for chunk in chain([sample], chunks):
                index_entries = [
                    (
                        page_id,
                        filename,
                        archive.tell(),
                        archive.write(compressor.compress(record)),
                    )
                    for page_id, record in chunk
                ]
                yield pa.record_batch(list(zip(*index_entries)), _INDEX_SCHEMA)
                if archive.tell() >= settings.archive_bytes:
                    break


def _stream_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as archive:
            decompressed = open_archive(archive).stream_reader(
                archive, read_across_frames=True
            )
            yield from _to_record_batches(
                parse_records(io.BufferedReader(decompressed, TILE_BYTES))
            )


def _fetch_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, file_entries in groupby(entries, itemgetter("path")):
        with open_file(path) as archive:
            decompressor = open_archive(archive)
            frames = (
                archive.read_at(entry["n_bytes"], entry["offset"])
                for entry in file_entries
            )
            streams = (io.BytesIO(decompressor.decompress(frame)) for frame in frames)
            yield from _to_record_batches(
                chain.from_iterable(map(parse_records, streams))
            )


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_size(
        records, lambda record: 256 + record["payload_bytes"], TILE_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)
