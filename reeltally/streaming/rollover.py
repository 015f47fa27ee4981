"""Archive live ratings per micro-batch and roll completed days over into the rating history.

A rollover has three atomic steps: persist the plan, write its rows to the history as one load, and
mark those rows as retired in the archive. If a rollover is interrupted between steps, the next one
resumes it from the persisted plan, so no row is lost or duplicated.

This module never deletes data. Batch directories before `RolloverState.first_live_batch` are never
listed or read again, so a retention policy may remove them at any time.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import to_utc_date
from reeltally.operators.cleaning import is_valid_rating
from reeltally.operators.events import EVENT_COLUMNS
from reeltally.sources.filesystem import (
    join_path,
    list_committed_versions,
    read_marker,
    write_marker,
)
from reeltally.sources.tables import SCHEMAS
from reeltally.sources.versions import VersionStore
from reeltally.streaming.job import StreamJob

PLANNED, RETIRED = "_PLANNED", "_RETIRED"

_INITIAL_LOAD_NO = 0
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class RolloverState:
    """The history's high-water marks as of load `load_no`. Defaults to the pre-rollover state.

    The history holds events that arrived before `cutoff_micros` and were archived before
    `next_batch`. Neither value ever decreases. An old event that a lagging stream archives later
    is left for the next rollover.
    """

    load_no: int = _INITIAL_LOAD_NO
    cutoff_micros: int = -(2**63)
    next_batch: int = 0
    first_live_batch: int = 0

    def covers(self) -> Column:
        """Return a predicate for archived events that are in the history after this rollover."""
        before_cutoff = unix_micros("arrived_at") < self.cutoff_micros
        return before_cutoff & (col("batch_id") < self.next_batch)


@dataclass(frozen=True)
class RatingHistory:
    """The warehouse ratings table, stored as Parquet and partitioned by ``load_no``."""

    spark: SparkSession
    path: str

    @property
    def loads(self) -> VersionStore:
        """The store holding the initial load and one incremental load per rollover."""
        return VersionStore(self.spark, self.path, SCHEMAS["ratings"], "load_no")

    def seed(self, ratings: DataFrame) -> None:
        """Write the historical ratings unchanged as the initial load, unless it already exists."""
        self.add(ratings, _INITIAL_LOAD_NO)

    def add(self, ratings: DataFrame, load_no: int) -> None:
        """Write a load, unless it already exists."""
        if load_no not in self.loads.numbers():
            self.loads.write(ratings.select(*EVENT_COLUMNS), load_no)

    def read(self) -> DataFrame:
        """Return all ratings, with ``is_live`` flagging those that came from the stream."""
        is_live = (col("load_no") > _INITIAL_LOAD_NO).alias("is_live")
        return self.loads.read_all().select(*EVENT_COLUMNS, is_live)


@dataclass(frozen=True)
class RollingArchive(StreamJob):
    """Staging area for valid, timestamped ratings awaiting `roll_over`. Duplicates are kept."""

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        valid_events = events.where(is_valid_rating() & col("ts").isNotNull())
        arrived_at = coalesce("arrived_at", current_timestamp()).alias("arrived_at")
        staged_events = valid_events.select(*EVENT_COLUMNS, arrived_at)
        return {"events": staged_events.writeStream.foreachBatch(self._land)}

    def read(self) -> DataFrame:
        """Return the events not yet retired, with the ``batch_id`` of their micro-batch."""
        completed = self.last_move(RETIRED)
        archived_events = self._batches.read(
            self._batches.run_from(completed.first_live_batch)
        )
        return archived_events.where(~completed.covers())

    def next_batch_id(self) -> int:
        """Return the id of the first micro-batch that hasn't been archived."""
        start = self.last_move(RETIRED).next_batch
        return start + len(self._batches.run_from(start))

    def last_move(self, step: str) -> RolloverState:
        """Return the latest rollover to have reached `step`, either `PLANNED` or `RETIRED`."""
        load_numbers = list_committed_versions(
            self.spark, join_path(self.folder, "moves"), "load_no", step
        )
        if not load_numbers:
            return RolloverState()
        return RolloverState(
            **json.loads(read_marker(self.spark, self._marker(load_numbers[-1], step)))
        )

    def record(self, state: RolloverState, step: str) -> None:
        """Write a marker file recording that a rollover has reached `step`."""
        write_marker(
            self.spark, self._marker(state.load_no, step), json.dumps(asdict(state))
        )

    @property
    def _batches(self) -> VersionStore:
        schema = f"{SCHEMAS['ratings']}, arrived_at timestamp"
        return VersionStore(
            self.spark, join_path(self.folder, "events"), schema, "batch_id"
        )

    def _marker(self, load_no: int, step: str) -> str:
        return join_path(self.folder, "moves", f"load_no={load_no}", step)

    def _land(self, events: DataFrame, batch_id: int) -> None:
        if batch_id >= self.next_batch_id():
            self._batches.write(events, batch_id)


def roll_over(
    archive: RollingArchive, history: RatingHistory, cutoff: datetime
) -> RolloverState:
    """Move archived events that arrived before `cutoff` into `history` and return the new state.

    A naive cutoff is treated as UTC, and one earlier than a previous rollover's is clamped to it.
    The stream may keep running. A history must be fed by a single archive, one rollover at a time.
    """
    completed = archive.last_move(RETIRED)
    planned = archive.last_move(PLANNED)
    if planned != completed:
        completed = _execute_rollover(planned, archive, history)

    cutoff_micros = (cutoff.replace(tzinfo=cutoff.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )
    load_no = max([completed.load_no, *history.loads.numbers()]) + 1
    state = RolloverState(
        load_no, max(cutoff_micros, completed.cutoff_micros), archive.next_batch_id()
    )
    min_remaining_batch = F.min(when(~state.covers(), col("batch_id")))
    first_live_expr = least(min_remaining_batch, lit(state.next_batch))
    n_eligible, first_live_batch = (
        archive.read().agg(count_if(state.covers()), first_live_expr).first()
    )
    if n_eligible == 0:
        return completed
    state = replace(state, first_live_batch=first_live_batch)
    archive.record(state, PLANNED)
    return _execute_rollover(state, archive, history)


def reconcile_daily_totals(
    archive: RollingArchive, history: RatingHistory
) -> DataFrame:
    """Return totals per store and UTC rating date, to verify that a rollover lost no data."""
    pending_events = archive.read().select(*EVENT_COLUMNS, lit(True), lit("archive"))
    all_ratings = (
        history.read().withColumn("store_name", lit("warehouse")).union(pending_events)
    )
    rating = col("rating").cast("double")
    daily_totals = all_ratings.groupBy(
        "store_name", to_utc_date(col("ts")).alias("day_label")
    ).agg(
        count("*").alias("n_rows"),
        count_if("is_live").alias("n_live"),
        F.sum(when(F.abs(rating) < float("inf"), rating).otherwise(0.0)).alias(
            "rating_sum"
        ),
    )
    label = coalesce(col("day_label").cast("string"), lit("undated"))
    return daily_totals.withColumn("day_label", label)


def _execute_rollover(
    state: RolloverState, archive: RollingArchive, history: RatingHistory
) -> RolloverState:
    """Write a planned rollover's events to the history and mark them as retired.

    The rebalance hint sizes output files by bytes, regardless of the number of micro-batches.
    """
    history.add(archive.read().where(state.covers()).hint("rebalance"), state.load_no)
    archive.record(state, RETIRED)
    return state
