"""Topic consumption with a per-partition rate limit.

Spark's file source can only rate-limit by whole files. This module tracks each topic partition's
position instead, so a trigger reads only its range of each partition from the stored topic.
"""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from reeltally.sources.filesystem import join_path
from reeltally.sources.merge_table import MergeTable
from reeltally.sources.scratch import Workspace
from reeltally.sources.topics import DEFAULT_PARTITION_LIMIT, Topic
from reeltally.sources.versions import VersionStore
from reeltally.streaming.job import cached

_PARTITION_COLUMN = "topic_partition"
_POSITION_TYPE = "struct<micros: bigint, message_id: bigint>"
_LEDGER_SCHEMA = (
    f"{_PARTITION_COLUMN} int, trigger_no int, n_taken bigint, first_message_id bigint, "
    f"last_message_id bigint, n_waiting bigint, position {_POSITION_TYPE}"
)
_PARTITION_RANGE_SCHEMA = (
    f"{_PARTITION_COLUMN} int, first {_POSITION_TYPE}, last {_POSITION_TYPE}, first_trigger int, last_trigger int, "
    "n_waiting bigint, lane_limit bigint"
)

# Maximum time ranges per scan filter. Every row is tested against each, so any excess is merged.
_MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class _Batch:
    """A batch's partition ranges (`stretches`) and the per-minute backlog counts used to plan it.

    Of the messages counted in `minutes`, ``n_skipped`` precede a partition's range. The counts are
    not persisted across runs, so `minutes` is None for a batch retried after a crash.
    """

    batch_id: int
    stretches: DataFrame
    minutes: DataFrame | None = None


@dataclass(frozen=True)
class RateLimitedConsumer:
    """Consumes a topic in triggers of at most `lane_limit` messages per partition.

    Partitions are ordered by arrival time and then by id, and must be append-only. Unused quota is
    not shared between them. The ledger under `folder` is also the checkpoint: a batch is committed
    once recorded there, and until then the same messages are redelivered with the same batch id.

    By default a batch is one trigger, and costs several Spark jobs. With `max_batches` and no
    trigger interval, triggers are grouped into at most that many batches. Setting `max_batches`
    also adds ``trigger_no`` to each message.
    """

    spark: SparkSession
    folder: str
    lane_limit: int = DEFAULT_PARTITION_LIMIT
    max_batches: int | None = None

    def __post_init__(self) -> None:
        if self.max_batches is not None and self.max_batches < 1:
            raise ValueError(f"max_batches must be at least 1, not {self.max_batches}")

    def drain(
        self,
        topic: Topic,
        process_batch: Callable[[DataFrame, int], None],
        trigger_seconds: float = 0,
        counts: DataFrame | None = None,
    ) -> None:
        """Pass the current backlog to `process_batch`, a ``foreachBatch`` sink, and then stop.

        To save a scan, pass the whole topic's materialized `count_by_minute` as `counts`. A first
        run then consumes only the counted messages; a resumed run recomputes the counts.
        """
        if self.lane_limit < 1 or not topic.has_positions:
            raise ValueError(
                f"A limit of {self.lane_limit} per lane can't be kept on {topic}"
            )
        messages = topic.read(self.spark)
        max_batches = None if trigger_seconds else self.max_batches
        next_trigger_time = time.monotonic()
        with Workspace() as workspace:
            for batch in self._batches(messages, counts, max_batches, workspace):
                _sleep_until(next_trigger_time)
                next_trigger_time = time.monotonic() + trigger_seconds
                self._take(messages, batch, process_batch)
        _sleep_until(next_trigger_time)

    def read(self) -> DataFrame:
        """Return the consumed count, message id range and lag for each trigger and partition."""
        return self._ledger.read().drop("position")

    @property
    def _ledger(self) -> MergeTable:
        return MergeTable(
            self.spark, join_path(self.folder, "lanes"), _LEDGER_SCHEMA, merge=None
        )

    @property
    def _stretches(self) -> VersionStore:
        return VersionStore(
            self.spark,
            join_path(self.folder, "stretches"),
            _PARTITION_RANGE_SCHEMA,
            "batch_id",
        )

    def _batches(
        self,
        messages: DataFrame,
        counts: DataFrame | None,
        max_batches: int | None,
        workspace: Workspace,
    ) -> Iterator[_Batch]:
        """Yield each batch after saving its partition ranges, starting with any uncommitted one."""
        for batch_id in self._stretches.run_from(self._ledger.next_batch_id()):
            ranges = self._stretches.read([batch_id])
            yield _Batch(batch_id, ranges.withColumn("n_skipped", lit(0)))
        backlog = self._waiting(messages)
        next_batch_id = self._ledger.next_batch_id()
        if counts is None or next_batch_id > 0:
            counts = workspace.store(count_by_minute(backlog))
        minute_counts = counts.dropna(subset=[_PARTITION_COLUMN, "minute"])
        plan = self._plan(backlog, minute_counts, max_batches, workspace)
        for batch_id, ranges in enumerate(plan, next_batch_id):
            self._stretches.write(ranges.drop("n_skipped").coalesce(1), batch_id)
            yield _Batch(batch_id, ranges, minute_counts)

    def _waiting(self, messages: DataFrame) -> DataFrame:
        """Return messages after each partition's committed position, without reading payloads."""
        committed = (
            self._ledger.read()
            .groupBy(_PARTITION_COLUMN)
            .agg(F.max("position").alias("reached"))
        )
        joined = messages.select(_PARTITION_COLUMN, "arrived_at", "message_id").join(
            committed, _PARTITION_COLUMN, "left"
        )
        return joined.where(
            col("reached").isNull() | (_message_position() > col("reached"))
        )

    def _plan(
        self,
        backlog: DataFrame,
        minute_counts: DataFrame,
        max_batches: int | None,
        workspace: Workspace,
    ) -> Iterator[DataFrame]:
        """Yield the ``first`` and ``last`` position per partition for each batch, in order.

        The counts identify the minutes that contain a range boundary, so only those are sorted.
        """
        extent_aggs = (
            F.min("n_before"),
            F.max("n_in_lane"),
            F.max("minute") - F.min("minute") + 1,
        )
        n_before, max_partition_size, n_minutes = minute_counts.agg(
            *extent_aggs
        ).first()
        if max_partition_size is None:
            return
        last_committed_trigger = (
            self._ledger.read().agg(F.max("trigger_no")).first()[0] or 0
        )
        min_trigger, max_trigger = (
            last_committed_trigger + 1 + n // self.lane_limit
            for n in (n_before, max_partition_size - 1)
        )
        triggers_per_batch = (
            math.ceil((max_trigger - min_trigger + 1) / max_batches)
            if max_batches
            else 1
        )
        first_trigger = lit(last_committed_trigger + 1)
        partition_limit = lit(self.lane_limit).cast("bigint")

        def get_batch_start(sequence_no: Column) -> Column:
            trigger_no = _trigger_no(sequence_no, first_trigger, partition_limit)
            return trigger_no - pmod(trigger_no - min_trigger, triggers_per_batch)

        prev_sequence_no = col("n_before")
        next_sequence_no = col("n_before") + col("n_arrived") + 1
        boundary_minutes = minute_counts.where(
            col("is_outer")
            | (get_batch_start(prev_sequence_no) != get_batch_start(next_sequence_no))
        )
        candidates = backlog.where(_build_arrival_filter(boundary_minutes, n_minutes))
        numbered = _assign_triggers(
            candidates,
            boundary_minutes,
            first_trigger,
            partition_limit,
            n_skipped=lit(0),
        )
        # Defer messages that arrived after the counts were computed to the next run.
        counted = numbered.where(col("number") <= col("n_in_lane"))
        ranges = counted.groupBy(
            get_batch_start(col("number")).alias("start"), _PARTITION_COLUMN
        ).agg(
            F.min(_message_position()).alias("first"),
            F.max(_message_position()).alias("last"),
            F.min("trigger_no").alias("first_trigger"),
            F.max("trigger_no").alias("last_trigger"),
            F.min(col("n_in_lane") - col("number")).alias("n_waiting"),
            partition_limit.alias("lane_limit"),
            F.min(col("n_before") + col("rank_in_minute") - 1).alias("n_skipped"),
        )
        plan = workspace.store(ranges)
        for start_trigger in range(min_trigger, max_trigger + 1, triggers_per_batch):
            # Collect one row per partition to the driver to avoid rescanning the plan on each use.
            batch_ranges = (
                plan.where(col("start") == start_trigger).drop("start").toArrow()
            )
            yield self.spark.createDataFrame(batch_ranges)

    def _take(
        self, messages: DataFrame, batch: _Batch, process_batch: Callable
    ) -> None:
        """Process and commit one batch, pushing its arrival time bounds down to the scan."""
        range_rows = batch.stretches.collect()
        arrival_micros = [
            position.micros for row in range_rows for position in (row.first, row.last)
        ]
        bounds = min(arrival_micros, default=0), max(arrival_micros, default=0)
        candidates = messages.where(_arrived_between(*bounds)).join(
            broadcast(batch.stretches), _PARTITION_COLUMN
        )
        batch_messages = candidates.where(
            _message_position().between(col("first"), col("last"))
        )
        if any(row.first_trigger < row.last_trigger for row in range_rows):
            minute_counts = (
                count_by_minute(batch_messages)
                if batch.minutes is None
                else batch.minutes
            )
            minute_counts = minute_counts.where(
                col("minute").between(
                    *(_epoch_minute(lit(micros)) for micros in bounds)
                )
            )
            batch_messages = _assign_triggers(
                batch_messages,
                minute_counts,
                col("first_trigger"),
                col("lane_limit"),
                col("n_skipped"),
            )
        else:
            batch_messages = batch_messages.withColumn(
                "trigger_no", col("first_trigger")
            )
        extra_columns = ["trigger_no"] if self.max_batches else []
        with cached(
            batch_messages.select(*messages.columns, "trigger_no", "n_waiting")
        ) as consumed:
            process_batch(
                consumed.select(*messages.columns, *extra_columns), batch.batch_id
            )
            self._ledger.write_batch(
                _build_ledger_entries(consumed.select("*", _message_position())),
                batch.batch_id,
            )


def count_by_minute(messages: DataFrame) -> DataFrame:
    """Count messages per topic partition and arrival minute.

    ``n_arrived`` is the count for the minute, ``n_before`` for all earlier minutes, and
    ``n_in_lane`` for the whole partition. ``first_micros`` and ``last_micros`` bound the minute's
    arrival times. ``is_outer`` flags the partition's first and last minutes.
    """
    micros = unix_micros("arrived_at")
    partition_window = Window.partitionBy(_PARTITION_COLUMN)
    minute_counts = messages.groupBy(
        _PARTITION_COLUMN, _epoch_minute(micros).alias("minute")
    ).agg(
        count("*").alias("n_arrived"),
        F.min(micros).alias("first_micros"),
        F.max(micros).alias("last_micros"),
    )
    return minute_counts.withColumns(
        {
            "n_before": F.sum("n_arrived").over(partition_window.orderBy("minute"))
            - col("n_arrived"),
            "n_in_lane": F.sum("n_arrived").over(partition_window),
            "is_outer": col("minute").isin(
                [agg_fn("minute").over(partition_window) for agg_fn in (F.min, F.max)]
            ),
        }
    )


def _assign_triggers(
    messages: DataFrame,
    minute_counts: DataFrame,
    first_trigger: Column,
    partition_limit: Column,
    n_skipped: Column,
) -> DataFrame:
    """Join `messages` to `minute_counts`, adding a per-partition ``number`` and ``trigger_no``.

    Rows are numbered within each arrival minute, so no task sorts a whole topic partition. The
    first `n_skipped` messages counted for a partition are absent from `messages` and not numbered.
    """
    with_minute = messages.withColumn(
        "minute", _epoch_minute(unix_micros("arrived_at"))
    )
    minute_window = Window.partitionBy("minute", _PARTITION_COLUMN).orderBy(
        "arrived_at", "message_id"
    )
    numbered = with_minute.withColumns(
        {
            "in_minute": row_number().over(minute_window),
            "rank_in_minute": rank().over(minute_window),
        }
    )
    sequence_no = greatest(col("n_before") - n_skipped, lit(0)) + col("in_minute")
    return numbered.join(minute_counts, ["minute", _PARTITION_COLUMN]).withColumns(
        {
            "number": sequence_no,
            "trigger_no": _trigger_no(sequence_no, first_trigger, partition_limit),
        }
    )


def _build_ledger_entries(consumed: DataFrame) -> DataFrame:
    """Aggregate a batch's consumed messages into one ledger row per partition and trigger."""
    trigger_stats = consumed.groupBy(_PARTITION_COLUMN, "trigger_no").agg(
        count("*").alias("n_taken"),
        F.min("position")["message_id"].alias("first_message_id"),
        F.max("position")["message_id"].alias("last_message_id"),
        F.min("n_waiting").alias("n_waiting"),
        F.max("position").alias("position"),
    )
    reverse_running_total = F.sum("n_taken").over(
        Window.partitionBy(_PARTITION_COLUMN).orderBy(desc("trigger_no"))
    )
    return trigger_stats.withColumn(
        "n_waiting", col("n_waiting") + reverse_running_total - col("n_taken")
    )


def _trigger_no(
    sequence_no: Column, first_trigger: Column, partition_limit: Column
) -> Column:
    return (first_trigger + floor((sequence_no - 1) / partition_limit)).cast("int")


def _build_arrival_filter(minute_counts: DataFrame, n_minutes: int) -> Column:
    """Build a pushdown filter covering at least `minute_counts`, which spans up to `n_minutes`."""
    bucket = floor(col("minute") / math.ceil(n_minutes / (_MAX_TIME_RANGES - 1)))
    time_ranges = (
        minute_counts.groupBy(bucket)
        .agg(F.min("first_micros"), F.max("last_micros"))
        .collect()
    )
    return reduce(
        or_, (_arrived_between(first, last) for _, first, last in sorted(time_ranges))
    )


def _arrived_between(first_micros: int, last_micros: int) -> Column:
    bounds = (timestamp_micros(lit(micros)) for micros in (first_micros, last_micros))
    return col("arrived_at").between(*bounds)


def _epoch_minute(micros: Column) -> Column:
    return floor(micros / 60_000_000)


def _message_position() -> Column:
    return struct(unix_micros("arrived_at").alias("micros"), "message_id").alias(
        "position"
    )


def _sleep_until(deadline: float) -> None:
    time.sleep(max(0.0, deadline - time.monotonic()))
