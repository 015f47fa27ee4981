"""Ingestion jobs that decode, validate, deduplicate or count topic messages into tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import to_utc_date
from reeltally.operators.cleaning import is_valid_rating
from reeltally.operators.events import EVENT_COLUMNS
from reeltally.sources.merge_table import MergeTable
from reeltally.sources.tables import SCHEMAS
from reeltally.streaming.job import StreamJob, cached

_EVENT_SCHEMA = f"message_id bigint, {SCHEMAS['ratings']}"


@dataclass(frozen=True)
class EventLog(StreamJob):
    """Appends every message as a typed event, without validation, filtering or deduplication."""

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        typed_events = events.select("message_id", *EVENT_COLUMNS, "event_time")
        return {"events": self._append_to("events", typed_events)}

    def read(self) -> DataFrame:
        return self._appended("events", f"{_EVENT_SCHEMA}, event_time timestamp")


@dataclass(frozen=True)
class EventArchive(StreamJob):
    """Archives valid, timestamped ratings and quarantines all other messages.

    The archive and quarantine are partitions of one table, committed atomically, so every message
    is in exactly one of them at any time.
    """

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = is_valid_rating() & col("ts").isNotNull()
        routed = events.select(
            "message_id",
            *EVENT_COLUMNS,
            to_utc_date(col("ts")).alias("rating_date"),
            when(is_valid, None).otherwise(col("payload")).alias("payload"),
            when(is_valid, "archive").otherwise("quarantine").alias("destination"),
        )
        return {
            "messages": self._append_to("messages", routed).partitionBy("destination")
        }

    def read(self) -> DataFrame:
        """Return the archived ratings."""
        return self._partition("archive").select(
            "message_id", *EVENT_COLUMNS, "rating_date"
        )

    def quarantine(self) -> DataFrame:
        """Return the messages that failed validation, with their payloads."""
        return self._partition("quarantine").select("message_id", "payload")

    def _partition(self, destination: str) -> DataFrame:
        schema = (
            f"{_EVENT_SCHEMA}, rating_date date, payload string, destination string"
        )
        return self._appended("messages", schema).where(
            col("destination") == destination
        )


@dataclass(frozen=True)
class DistinctEvents(StreamJob):
    """Deduplicates events, dropping any without a user id, movie id or timestamp.

    Each micro-batch is anti-joined against the stored events for the same dates. The stream is
    therefore stateless, and a new event is written no matter how late it arrives.
    """

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        keyed_events = events.select(*EVENT_COLUMNS).dropna(
            subset=["user_id", "movie_id", "ts"]
        )
        dated_events = keyed_events.withColumn(
            "day_no", unix_date(to_utc_date(col("ts")))
        )
        return {"events": dated_events.writeStream.foreachBatch(self._add_new)}

    @property
    def table(self) -> MergeTable:
        """The table of deduplicated events."""
        return self._merge_table("events", f"{SCHEMAS['ratings']}, day_no int")

    def read(self) -> DataFrame:
        return self.table.read().drop("day_no")

    def _add_new(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_batch_id():
            return
        with cached(batch.distinct()) as events:
            # Distinct dates are few enough to collect, and literals let the scan skip other days.
            (days,) = events.agg(collect_set("day_no")).first()
            existing = self.table.read().where(col("day_no").isin(days))
            join_conditions = [
                events[name].eqNullSafe(existing[name]) for name in EVENT_COLUMNS
            ]
            self.table.write_batch(
                events.join(existing, join_conditions, "left_anti"), batch_id
            )


@dataclass(frozen=True)
class IntakeLedger(StreamJob):
    """Tracks ingestion metrics for each topic partition, in total and per trigger."""

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ledger": events.writeStream.foreachBatch(self.record)}

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch's ingestion metrics into the ledger."""
        is_complete = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)
        )
        entries = events.select(
            "topic_partition",
            lit(1).alias("n_messages"),
            is_complete.cast("int").alias("n_complete"),
            col("message_id").alias("min_message_id"),
            col("message_id").alias("max_message_id"),
        )
        self.table.merge_batch(entries, batch_id)

    @property
    def table(self) -> MergeTable:
        """The ledger table. Its change log records message counts per trigger and partition."""
        schema = (
            "topic_partition int, n_messages bigint, n_complete bigint, "
            "min_message_id bigint, max_message_id bigint"
        )
        return self._merge_table("ledger", schema, _aggregate_partition_totals)

    def read(self) -> DataFrame:
        return self.table.read()


def _aggregate_partition_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("topic_partition").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_complete").alias("n_complete"),
        F.min("min_message_id").alias("min_message_id"),
        F.max("max_message_id").alias("max_message_id"),
    )
