"""Tests for the rate-limited consumer's scans, shuffles and batching, using synthetic messages."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from reeltally.sources.scratch import materialize
from reeltally.sources.topics import FolderTopic
from reeltally.streaming.intake import RateLimitedConsumer, count_by_minute
from tests.support import (
    create_arrow_table,
    utc_datetime,
    to_multiset,
    get_executed_plan,
    create_df,
    payload,
    measure_shuffle_bytes,
)


def create_folder_topic(folder: Path, messages: list[tuple]) -> FolderTopic:
    file = folder / "rating_messages.parquet"
    pq.write_table(create_arrow_table("rating_messages", messages), file)
    return FolderTopic(str(file))


def discard(batch, batch_id):
    pass


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Count rows read from folder topics. Blocks predicate pushdown, so every scan is full."""
    counter = spark.sparkContext.accumulator(0)
    original_read = FolderTopic.read

    def count_row() -> bool:
        counter.add(1)
        return True

    count_udf = udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        FolderTopic, "read", lambda *args: original_read(*args).where(count_udf())
    )
    return counter


def test_multi_trigger_batch_scans_topic_once(spark, tmp_path, rows_read):
    messages = [(n, n % 2, utc_datetime(7 * n), None) for n in range(60)]
    consumer = RateLimitedConsumer(
        spark, f"{tmp_path}/job", lane_limit=5, max_batches=3
    )
    consumer.drain(create_folder_topic(tmp_path, messages), discard)
    n_planning_scans = 2
    assert rows_read.value == (n_planning_scans + consumer.max_batches) * len(messages)


def test_planning_does_not_shuffle_backlog(spark, tmp_path, either_scale):
    messages = [(n, n % 2, utc_datetime(n / 4), None) for n in range(60_000)]
    topic = create_folder_topic(tmp_path, messages)
    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job", lane_limit=20_000)
    assert measure_shuffle_bytes(
        spark, lambda: consumer.drain(topic, discard)
    ) < 2 * len(messages)
    assert sorted(consumer.read().collect()) == [
        (0, 1, 20_000, 0, 39_998, 10_000),
        (0, 2, 10_000, 40_000, 59_998, 0),
        (1, 1, 20_000, 1, 39_999, 10_000),
        (1, 2, 10_000, 40_001, 59_999, 0),
    ]


def test_burst_within_one_minute_is_split_across_batches(spark, tmp_path, either_scale):
    arrivals = [-61, *(n // 3 for n in range(21)), 60, 600]
    messages = [(n, 0, utc_datetime(second), None) for n, second in enumerate(arrivals)]
    consumer = RateLimitedConsumer(
        spark, f"{tmp_path}/job", lane_limit=4, max_batches=3
    )
    consumer.drain(create_folder_topic(tmp_path, messages[::-1]), discard)
    expected_progress = [(0, n + 1, 4, 4 * n, 4 * n + 3, 20 - 4 * n) for n in range(6)]
    assert sorted(consumer.read().collect()) == expected_progress


def test_consumes_duplicates_and_nulls_if_partition_and_arrival_time_are_set(
    spark, tmp_path, either_scale
):
    valid = [
        (None, 0, utc_datetime(0), ""),
        (1, 0, utc_datetime(0), None),
        *[(2, 0, utc_datetime(70), "x")] * 2,
    ]
    valid += [
        (1, 0, utc_datetime(130), None),
        (3, 0, utc_datetime(131), None),
        (4, 0, utc_datetime(200), None),
    ]
    invalid = [(5, None, utc_datetime(0), None), (6, 0, None, None), (7, 1, None, None)]
    sink = FolderTopic(f"{tmp_path}/outlet")
    consumer = RateLimitedConsumer(
        spark, f"{tmp_path}/job", lane_limit=3, max_batches=2
    )
    consumer.drain(create_folder_topic(tmp_path, valid + invalid), sink.publish_batch)
    assert to_multiset(sink.read(spark).drop("arrived_at")) == to_multiset(
        (*m[:2], m[3]) for m in valid
    )
    assert to_multiset(consumer.read()) == to_multiset(
        [(0, 1, 3, None, 2, 4), (0, 2, 2, 2, 1, 2), (0, 3, 2, 3, 4, 0)]
    )


def test_empty_topic_fires_no_trigger(spark, tmp_path):
    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job", max_batches=2)
    consumer.drain(
        create_folder_topic(tmp_path, []), lambda *_: pytest.fail("Nothing is waiting")
    )
    assert consumer.read().isEmpty()


def test_stale_counts_do_not_drop_or_duplicate_messages(spark, tmp_path):
    messages = [(n, 0, utc_datetime(0), None) for n in range(5)]
    topic = FolderTopic(f"{tmp_path}/topic")
    sink = FolderTopic(f"{tmp_path}/outlet")
    topic.publish(create_df(spark, "rating_messages", messages[:3]))
    stale_counts = materialize(count_by_minute(topic.read(spark)))
    topic.publish(create_df(spark, "rating_messages", messages[3:]))
    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job")
    for _ in range(2):
        consumer.drain(topic, sink.publish_batch, counts=stale_counts)
    assert to_multiset(sink.read(spark)) == to_multiset(topic.read(spark))
    assert sorted(consumer.read().collect()) == [(0, 1, 3, 0, 2, 0), (0, 2, 2, 3, 4, 0)]


def test_trigger_scans_only_source_topic(spark, tmp_path):
    plans = []
    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job")
    topic = create_folder_topic(tmp_path, [(1, 0, utc_datetime(0), None)])
    consumer.drain(topic, lambda batch, _: plans.append(get_executed_plan(batch)))
    (plan,) = plans
    assert set(re.findall(r"ReadSchema: struct<(\w+)", plan)) == {"message_id"}


def test_empty_trigger_does_not_stop_consumer(spark, tmp_path):
    messages = [
        (1, 0, utc_datetime(0), None),
        (2, 1, None, None),
        (3, 1, None, None),
        (4, 1, utc_datetime(0), None),
    ]
    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job", lane_limit=1)
    consumer.drain(create_folder_topic(tmp_path, messages), discard)
    assert sorted(consumer.read().collect()) == [(0, 1, 1, 1, 1, 0), (1, 3, 1, 4, 4, 0)]
