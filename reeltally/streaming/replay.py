"""Replay stored messages through a streaming job to rebuild its tables or test restart recovery.

Messages are delivered unchanged, each exactly once, through a topic folder in scratch space.
"""

import time
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, unix_date, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.times import to_utc_date
from reeltally.operators.alerts import TRIGGER_SECONDS
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.sources.filesystem import join_path, move, get_size_bytes
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.topics import FolderTopic
from reeltally.streaming.job import StreamJob, wait_until

# Minimum and maximum target size of a shuffle partition, in bytes of stored messages.
_MIN_PARTITION_BYTES = 2**19
_MAX_PARTITION_BYTES = 2**24

# Makes Spark filter late events by the current watermark, as it does after a restart, rather than
# the previous one. Suitable for queries with a single stateful operator.
EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def get_replay_settings(spark: SparkSession, topic_path: str) -> dict[str, str]:
    """Return job `settings` with the shuffle partition count scaled to the topic's size.

    Small topics get few partitions, since each partition commits its state on every trigger and
    adaptive query execution can't coalesce them.
    """
    size_bytes = get_size_bytes(spark, topic_path)
    parallelism = spark.sparkContext.defaultParallelism
    target_partitions = max(
        min(parallelism, 1 + size_bytes // _MIN_PARTITION_BYTES),
        size_bytes // _MAX_PARTITION_BYTES,
    )
    n_partitions = min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return {SHUFFLE_PARTITIONS: str(n_partitions)}


def replay_with_restart(
    job: StreamJob, messages: DataFrame, stop_at: datetime | None = None
) -> None:
    """Replay `messages`, restarting `job` at arrival time `stop_at` (by default, the midpoint)."""
    if stop_at is None:
        _replay_backlogs(job, _split_by_arrival_time(messages, 2))
    else:
        is_before_stop = col("arrived_at") < lit(stop_at)
        _replay_backlogs(
            job, [messages.where(is_before_stop), messages.where(~is_before_stop)]
        )


def replay_by_day(job: StreamJob, messages: DataFrame) -> None:
    """Run `job` once per UTC arrival date, in order, resuming from its checkpoints each time."""
    day_no = unix_date(to_utc_date(unix_seconds("arrived_at")))
    (days,) = messages.agg(collect_set(day_no)).first()
    _replay_backlogs(
        job, [messages.where(day_no == day) for day in sorted(days)] or [messages]
    )


def replay_live(
    job: StreamJob,
    messages: DataFrame,
    n_triggers: int = 3,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> None:
    """Run `job` with a processing-time trigger while publishing `messages` to its topic.

    The job starts from the topic's latest position. Messages are published in arrival order, split
    into equal time intervals, one for each of `n_triggers` triggers.
    """
    spark = job.spark
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    staging_path = create_scratch_folder(spark, "drafts")
    stream = topic.stream_from_newest(spark, job.folder)
    n_published = 0
    queries = None
    with ExitStack() as stack:
        for index, batch in enumerate(_split_by_arrival_time(messages, n_triggers)):
            n_published += overwrite_parquet(
                batch, join_path(staging_path, str(index))
            ).count()
            move(
                spark,
                join_path(staging_path, str(index)),
                join_path(topic.path, str(index)),
            )
            queries = queries or stack.enter_context(
                job.running(stream, trigger_seconds)
            )
            _await_messages_processed(queries, n_published, trigger_seconds)


def _replay_backlogs(job: StreamJob, backlogs: list[DataFrame]) -> None:
    topic = FolderTopic(create_scratch_folder(job.spark, "topic"))
    for backlog in backlogs:
        topic.publish(backlog)
        job.drain(topic.stream(job.spark))


def _split_by_arrival_time(messages: DataFrame, n_intervals: int) -> list[DataFrame]:
    """Split messages into equal-length arrival time intervals, at one-second granularity."""
    arrival_ts = unix_seconds("arrived_at")
    min_ts, max_ts = (
        value or 0
        for value in messages.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    interval_no = floor((arrival_ts - min_ts) * n_intervals / (max_ts - min_ts + 1))
    return [messages.where(interval_no == index) for index in range(n_intervals)]


def _await_messages_processed(
    queries: list[StreamingQuery], n_messages: int, trigger_seconds: int
) -> None:
    """Wait until every query has processed the `n_messages` published so far.

    Progress reports usually confirm this immediately. On timeout, fall back to
    ``processAllAvailable``, which is reliable but has to wait for an idle trigger.
    """
    deadline = time.monotonic() + 3 * trigger_seconds

    def get_lagging_queries() -> list[StreamingQuery]:
        return [
            q
            for q in queries
            if sum(p.numInputRows for p in q.recentProgress) < n_messages
        ]

    wait_until(
        queries, lambda: not get_lagging_queries() or time.monotonic() > deadline
    )
    for query in get_lagging_queries():
        query.processAllAvailable()
