"""Base classes for streaming jobs: table and checkpoint locations, and query lifecycle."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.operators.alerts import TRIGGER_SECONDS
from reeltally.operators.events import EVENT_COLUMNS, decode_events
from reeltally.session import ROCKSDB_STATE_STORE_CONF, session_settings
from reeltally.sources.filesystem import join_path
from reeltally.sources.merge_table import COMPACTION_INTERVAL, MergeTable
from reeltally.sources.topics import MESSAGE_SCHEMA
from reeltally.streaming.clock import is_future_dated

# Polling starts at a short interval and backs off exponentially up to the maximum.
_INITIAL_POLL_SECONDS = 0.02
_MAX_POLL_SECONDS = 1.0

# A query copies the session config on start, so only one job may override it at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """One or more streaming queries over rating messages.

    Tables and checkpoints are stored under `folder`, which must be on shared storage. A job
    restarted with the same folder resumes from its checkpoints.

    `settings` override the session config for this job only. The first run fixes the number of
    partitions. State is stored in RocksDB. For `compact_every`, see `MergeTable`.
    """

    spark: SparkSession
    folder: str
    settings: dict[str, str] = field(default_factory=dict, kw_only=True)
    compact_every: int | None = field(default=COMPACTION_INTERVAL, kw_only=True)

    @abstractmethod
    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers over the decoded events, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def run(self, messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS) -> None:
        """Run until any query terminates or fails, then stop the others."""
        with self.running(messages, trigger_seconds) as queries:
            wait_until(queries, lambda: not all(query.isActive for query in queries))

    def drain(self, messages: DataFrame) -> None:
        """Process all currently available messages, then stop."""
        with self.running(messages, trigger_seconds=None) as queries:
            wait_until(queries, lambda: not any(query.isActive for query in queries))

    @contextmanager
    def running(
        self, messages: DataFrame, trigger_seconds: int | None = TRIGGER_SECONDS
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries concurrently, and stop them on exit."""
        if trigger_seconds is None:
            trigger_options = {"availableNow": True}
        else:
            trigger_options = {"processingTime": f"{trigger_seconds} seconds"}
        with ExitStack() as stack:
            queries = []
            for name, sink in self._all_sinks(decode_events(messages)).items():
                writer = sink.option("checkpointLocation", self.checkpoint(name))
                with _start_lock, session_settings(
                    self.spark, ROCKSDB_STATE_STORE_CONF | self.settings
                ):
                    queries.append(writer.trigger(**trigger_options).start())
                stack.callback(queries[-1].stop)
            yield queries

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named query's offsets and state."""
        return join_path(self.folder, "checkpoints", name)

    def _all_sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return self.sinks(events)

    def _merge_table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> MergeTable:
        return MergeTable(
            self.spark, join_path(self.folder, name), schema, merge, self.compact_every
        )

    def _append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Build a Parquet sink. Its commit log guarantees exactly-once output across retries."""
        return df.writeStream.format("parquet").option(
            "path", join_path(self.folder, table)
        )

    def _appended(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(join_path(self.folder, table))


@dataclass(frozen=True)
class ClockedJob(StreamJob):
    """A job that closes windows based on event time.

    A single far-future event could advance the watermark enough to make all valid events late. Set
    `max_early_seconds` whenever producer clocks can't be trusted: events dated more than that
    after their arrival are then quarantined instead of counted. See `set_aside`.
    """

    max_early_seconds: int | None = field(default=None, kw_only=True)

    def set_aside(self) -> DataFrame:
        """Return the raw messages that were quarantined as future-dated."""
        return self._appended("future_dated", MESSAGE_SCHEMA)

    def _all_sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        if self.max_early_seconds is None:
            return self.sinks(events)
        is_future_event = is_future_dated(self.max_early_seconds)
        future_messages = events.where(is_future_event).drop(
            *EVENT_COLUMNS, "event_time"
        )
        quarantine_sinks = {
            "future_dated": self._append_to("future_dated", future_messages)
        }
        return self.sinks(events.where(~is_future_event)) | quarantine_sinks


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so it is computed once and the planner knows its actual size."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def wait_until(queries: list[StreamingQuery], is_done: Callable[[], bool]) -> None:
    """Block until `is_done` returns True, propagating any query failure as soon as it occurs."""
    poll_seconds = _INITIAL_POLL_SECONDS
    while True:
        done = is_done()
        for query in queries:
            if not query.isActive:
                query.awaitTermination()
        if done:
            return
        time.sleep(poll_seconds)
        poll_seconds = min(poll_seconds * 1.01, _MAX_POLL_SECONDS)
