"""Sources and sinks for rating messages: a Kafka topic or a file-based substitute.

All topics are read with the ``rating_messages`` schema, so jobs are independent of the backend.
"""

import json
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamReader

from reeltally.sources.filesystem import (
    join_path,
    exists,
    move,
    read_marker,
    write_marker,
)
from reeltally.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["rating_messages"]

# Rate limit in messages per partition per trigger: 100 per second for a 12-second trigger.
DEFAULT_PARTITION_LIMIT = 1_200

_KAFKA_PREFIX = "kafka://"
_MAX_TOPIC_PARTITIONS = 2**16

_Reader = DataFrameReader | DataStreamReader


class Topic(Protocol):
    """Interface for reading and publishing messages."""

    @property
    def has_positions(self) -> bool:
        """Whether messages have ids that a consumer can use as offsets within a partition."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest one retained."""

    def stream_from_newest(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Stream only messages that arrive after the job in `job_folder` was first started."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with a ``payload`` column as new messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    The Kafka source splits its rate limit across partitions in proportion to lag. To enforce the
    per-partition `lane_limit`, each of the `n_lanes` partitions therefore gets its own reader.
    Without a limit, a partition with a large backlog is read by several tasks.
    """

    servers: str
    name: str
    lane_limit: int | None = DEFAULT_PARTITION_LIMIT
    n_lanes: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    has_positions = True

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._subscribe(spark, "earliest")

    def stream_from_newest(self, spark: SparkSession, job_folder: str) -> DataFrame:
        return self._subscribe(spark, "latest")

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return self._load(spark, reader)

    def publish(self, messages: DataFrame) -> None:
        """Send each ``payload`` as a message without a key."""
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def stream_options(self, starting_offsets: str) -> list[dict[str, str]]:
        """Return the Kafka source options for each stream reader."""
        base_options = {"startingOffsets": starting_offsets} | self._connection()
        if self.lane_limit is None:
            return [base_options | {"subscribe": self.name}]
        if not self.n_lanes:
            raise ValueError(
                f"A limit per lane needs the number of lanes of {self.name!r}"
            )
        rate_limited_options = base_options | {
            "maxOffsetsPerTrigger": str(self.lane_limit)
        }
        return [
            rate_limited_options | {"assign": json.dumps({self.name: [n]})}
            for n in range(self.n_lanes)
        ]

    def _subscribe(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        reader_options = self.stream_options(starting_offsets)
        readers = [
            spark.readStream.format("kafka").options(**options)
            for options in reader_options
        ]
        if self.lane_limit is None:
            return self._load(spark, *readers)
        return kafka_records_to_messages(
            reduce(DataFrame.union, (reader.load() for reader in readers))
        )

    def _load(self, spark: SparkSession, reader: _Reader) -> DataFrame:
        min_partitions = self.options.get(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return kafka_records_to_messages(reader.load(minPartitions=min_partitions))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic: ``parquet`` with all message columns, or ``text``, one payload per line.

    Text messages have a null ``message_id``, belong to partition 0, and use the file modification
    time as ``arrived_at``.
    """

    path: str
    file_format: str = "parquet"
    files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if self.file_format not in ("parquet", "text"):
            raise ValueError(
                f"A message folder holds parquet or text, not {self.file_format!r}"
            )

    @property
    def has_positions(self) -> bool:
        return self.file_format == "parquet"

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(self._stream_files(spark))

    def stream_from_newest(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Stream files modified since the job was first started.

        The start time is persisted so that files arriving while the job is down aren't skipped.
        """
        marker = join_path(job_folder, "_first_start")
        if not exists(spark, marker):
            write_marker(spark, marker, str(time.time_ns() // 1_000_000))
        first_start = timestamp_millis(lit(int(read_marker(spark, marker))))
        is_new = col("_metadata.file_modification_time") >= first_start
        return self._as_messages(self._stream_files(spark).where(is_new))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(self._load(spark.read))

    def publish(self, messages: DataFrame) -> None:
        """Append `messages` to the folder as new files. The text format stores only payloads."""
        output_df = (
            messages.select("payload") if self.file_format == "text" else messages
        )
        output_df.write.save(self.path, format=self.file_format, mode="append")

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch atomically and idempotently. For use with ``foreachBatch``."""
        spark = messages.sparkSession
        batch_folder = join_path(self.path, f"batch-{batch_id}")
        if not exists(spark, batch_folder):
            staging_folder = join_path(self.path, f"_draft-{uuid.uuid4().hex}")
            FolderTopic(staging_folder, self.file_format).publish(messages)
            move(spark, staging_folder, batch_folder)

    def _stream_files(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream
        if self.files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return self._load(reader)

    def _load(self, reader: _Reader) -> DataFrame:
        schema = "payload string" if self.file_format == "text" else MESSAGE_SCHEMA
        return reader.load(
            self.path, self.file_format, schema, recursiveFileLookup=True
        )

    def _as_messages(self, df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            return df
        return df.select(
            lit(None).cast("bigint").alias("message_id"),
            lit(0).alias("topic_partition"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            "payload",
        )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from partition and offset."""
    return records.select(
        (col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def resolve_topic(
    address: str,
    file_format: str = "text",
    lane_limit: int | None = None,
    n_lanes: int | None = None,
) -> Topic:
    """Return a `KafkaTopic` for ``kafka://<servers>/<name>``, or a `FolderTopic` for other paths.

    For Kafka, the per-partition `lane_limit` defaults to `DEFAULT_PARTITION_LIMIT`; 0 disables it.
    Folders are streamed in whole files, so setting a limit raises `ValueError`. Use
    `reeltally.streaming.intake` to rate-limit them.
    """
    if not address.startswith(_KAFKA_PREFIX):
        if lane_limit:
            raise ValueError(
                "A stream of files can't keep a limit per lane; relay it by 'intake'"
            )
        return FolderTopic(address, file_format)
    servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_PREFIX}<servers>/<topic>, not {address!r}")
    limit = DEFAULT_PARTITION_LIMIT if lane_limit is None else lane_limit
    return KafkaTopic(servers, name, limit or None, n_lanes)
