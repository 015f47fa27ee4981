"""A keyed, merge-on-read Parquet table for incremental streaming updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.filesystem import join_path
from reeltally.sources.versions import VersionStore

# A day's worth of 12-second triggers.
COMPACTION_INTERVAL = 7_200

_SEED_BATCH_ID = -1


@dataclass(frozen=True)
class MergeTable:
    """A snapshot plus later micro-batch changes, which `merge` reduces to one row per key.

    Each micro-batch writes only its own changes, to a folder named after its batch id. Write cost
    is independent of table size, and replays after a crash are idempotent. Changes are compacted
    into a new snapshot every `compact_every` batches. If that is None, call `compact` explicitly;
    another application may do so while the stream runs. Folders older than the latest snapshot are
    no longer listed or read, and can be removed by a retention policy.

    If `merge` is None, the table is append-only. Each snapshot then holds only the changes since
    the previous one, so each row is compacted at most once and all snapshots must be retained.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None
    compact_every: int | None = COMPACTION_INTERVAL

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if not self._snapshots.numbers():
            self._snapshots.write(self.merge(df), _SEED_BATCH_ID)

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge and write a batch that may have duplicate keys. For use with ``foreachBatch``."""
        self.write_batch(self.merge(batch_df), batch_id)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch that already has one row per key. For use with ``foreachBatch``."""
        self._changes.write(batch_df, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(*self._current())

    def changes(self) -> DataFrame:
        """Return the rows written by each batch, with their ``batch_id``."""
        return self._changes.read_all()

    def compact(self) -> None:
        """Compact pending changes into a new snapshot."""
        snapshot_ids, change_ids = self._current()
        if change_ids:
            self._snapshots.write(
                self._merged(snapshot_ids if self.merge else [], change_ids),
                change_ids[-1],
            )

    def next_batch_id(self) -> int:
        """Return the id of the first batch not yet committed to the table."""
        snapshot_ids, change_ids = self._current()
        return max([_SEED_BATCH_ID, *snapshot_ids, *change_ids]) + 1

    @property
    def _snapshots(self) -> VersionStore:
        return VersionStore(
            self.spark, join_path(self.path, "snapshots"), self.schema, "batch_id"
        )

    @property
    def _changes(self) -> VersionStore:
        return VersionStore(
            self.spark, join_path(self.path, "changes"), self.schema, "batch_id"
        )

    def _current(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.numbers()
        change_ids = self._changes.run_from(
            max(snapshot_ids, default=_SEED_BATCH_ID) + 1
        )
        return snapshot_ids[-1:] if self.merge else snapshot_ids, change_ids

    def _merged(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        if not change_ids:
            return self._snapshots.read(snapshot_ids).drop("batch_id")
        df = self._changes.read(change_ids)
        if snapshot_ids:
            df = df.union(self._snapshots.read(snapshot_ids))
        df = df.drop("batch_id")
        return self.merge(df) if self.merge else df
