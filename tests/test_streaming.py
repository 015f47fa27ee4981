"""Per-trigger tests for the streaming jobs: restarts, crashes, late events and invalid messages."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally.operators.alerts import LOW_RATING
from reeltally.operators.events import decode_events
from reeltally.operators.lateness import alert_history, find_late_events, lateness_sweep
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.sources.topics import FolderTopic
from reeltally.streaming import detectors, landing, serving
from reeltally.streaming.intake import RateLimitedConsumer
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import get_replay_settings
from tests.support import (
    SECONDS_PER_DAY,
    create_arrow_table,
    utc_datetime,
    to_multiset,
    create_df,
    payload,
)


class StreamJobHarness:
    """Publish test events to a job's topic. Each delivery runs the job from its checkpoints."""

    def __init__(self, job: StreamJob, topic_folder: Path):
        self.job = job
        self.topic_folder = topic_folder
        self.n_sent = 0
        topic_folder.mkdir()

    def deliver(self, *events: tuple | str | None, arrival: int = 0) -> None:
        payloads = [
            payload(*event) if isinstance(event, tuple) else event for event in events
        ]
        messages = [
            (n, 0, utc_datetime(arrival), value)
            for n, value in enumerate(payloads, start=self.n_sent)
        ]
        self.n_sent += len(messages)
        file = self.topic_folder / f"{self.n_sent}.parquet"
        pq.write_table(create_arrow_table("rating_messages", messages), file)
        self._drain()

    def deliver_across_a_crash(self, *events: tuple | str | None) -> None:
        """Deliver events, simulate a crash between the table writes and batch commits, then restart."""
        previous_commits = self._commits()
        self.deliver(*events)
        lost_commits = self._commits() - previous_commits
        for commit in lost_commits:
            if commit.with_name(str(int(commit.name) - 1)) in lost_commits:
                _delete_log_entry(commit.parent.with_name("offsets") / commit.name)
            _delete_log_entry(commit)
        self._drain()
        assert lost_commits and lost_commits <= self._commits()

    def _commits(self) -> set[Path]:
        return set(Path(self.job.folder).glob("checkpoints/*/commits/[0-9]*"))

    def _drain(self) -> None:
        self.job.drain(FolderTopic(str(self.topic_folder)).stream(self.job.spark))


def _delete_log_entry(log_entry: Path) -> None:
    for file in log_entry.parent.iterdir():
        if file.name.lstrip(".").split(".")[0] == log_entry.name:
            file.unlink()


@pytest.fixture
def rehearse(spark, tmp_path):
    def create_job_and_harness(job_class, **settings):
        job = job_class(spark, str(tmp_path / "job"), **settings)
        return job, StreamJobHarness(job, tmp_path / "topic")

    return create_job_and_harness


def make_one_star_ratings(movie_id: int, *timestamps: int) -> list[tuple]:
    return [(None, movie_id, 1.0, ts) for ts in timestamps]


def test_replay_shuffle_partitions_scale_with_backlog_size(spark, tmp_path):
    with open(tmp_path / "messages", "wb") as backlog:
        assert get_replay_settings(spark, str(tmp_path)) == {SHUFFLE_PARTITIONS: "1"}
        backlog.truncate(2**28)
    expected_settings = {SHUFFLE_PARTITIONS: spark.conf.get(SHUFFLE_PARTITIONS)}
    assert get_replay_settings(spark, str(tmp_path)) == expected_settings


@pytest.mark.parametrize("slice_seconds", [3_600, 27, 5])
def test_flood_session_is_reported_once_whether_open_or_closed(rehearse, slice_seconds):
    detector, harness = rehearse(detectors.FloodSessions, slice_seconds=slice_seconds)
    harness.deliver(*[(1, None, None, ts) for ts in (0, 1, 2, 3, 15, 28)])
    assert to_multiset(detector.read()) == to_multiset([(1, 0, 15, 5)])
    harness.deliver((1, None, None, 27), (2, None, None, 500))
    assert to_multiset(detector.read()) == to_multiset([(1, 0, 28, 7)])


def test_drop_alert_is_retracted_when_daily_rating_recovers(spark, rehearse):
    detector, harness = rehearse(detectors.DailyDrops)
    history_df = create_df(
        spark, "ratings", [(None, movie_id, 4.0, None) for movie_id in (1, 2, 3)]
    )
    detector.seed(
        history_df,
        create_df(spark, "movies", [(1, "A", None), (2, "B", None), (4, "C", None)]),
    )
    harness.deliver(
        *[(None, movie_id, 3.0, 60) for movie_id in (1, 2, 3, 4)] * 30,
        (1, 9, 3.0, 2 * SECONDS_PER_DAY),
    )
    assert to_multiset(detector.read().select("title", "score")) == to_multiset(
        [("A", 30.0), ("B", 30.0)]
    )
    harness.deliver(*[(None, 1, 5.0, 0)] * 4)
    assert to_multiset(detector.read().select("title")) == to_multiset([("B",)])


def test_hot_movie_detector_respects_counter_limit_across_triggers(rehearse):
    detector, harness = rehearse(detectors.HotMovies, n_counters=9)
    batches = [
        [1] * 30 + [2] * 9 + list(range(100, 161)),
        [1] * 15 + [3] * 45 + [*range(40)],
    ]
    for movie_ids in batches:
        harness.deliver(*[(None, movie_id, None, 0) for movie_id in movie_ids])
    assert detector.table.read().where("movie_id IS NOT NULL").count() <= 9
    true_counts = Counter(batches[0] + batches[1])
    max_error = 200 / 10
    hot_movies = detector.read().collect()
    assert {(row.movie_id, row.n_day_events) for row in hot_movies} == {
        (1, 200),
        (3, 200),
    }
    assert all(
        0 <= true_counts[row.movie_id] - row.approx_events <= max_error
        for row in hot_movies
    )


def test_each_message_is_archived_or_quarantined_exactly_once(rehearse):
    archive, harness = rehearse(landing.EventArchive)
    invalid_payloads = [None, "ping", payload(1, 2, 5.5, 0), payload(1, 2, 3.0, 2**62)]
    harness.deliver((1, 2, 3.0, 9 * SECONDS_PER_DAY), *invalid_payloads[:2])
    harness.deliver_across_a_crash(
        *invalid_payloads[2:], (1, 2, 3.0, -1), (1, 2, 3.0, -1)
    )
    assert to_multiset(archive.read().select("message_id")) == to_multiset(
        zip([0, 5, 6])
    )
    assert to_multiset(archive.quarantine()) == to_multiset(
        enumerate(invalid_payloads, start=1)
    )


def test_events_are_deduplicated_regardless_of_lateness(rehearse):
    dedup_job, harness = rehearse(landing.DistinctEvents, compact_every=2)
    first = (1, 2, 3.0, 0)
    unrated = (1, 2, None, 0)
    newer = (1, 2, 3.0, 30 * SECONDS_PER_DAY)
    month_late = (5, 2, 3.0, 1)
    harness.deliver(first, first, unrated)
    harness.deliver_across_a_crash(first, unrated, newer, newer)
    harness.deliver(first, newer, month_late, month_late)
    assert to_multiset(dedup_job.read()) == to_multiset(
        [first, unrated, newer, month_late]
    )


def test_older_rating_never_overwrites_newer_rating(spark, rehearse):
    latest_ratings, harness = rehearse(serving.LatestRatings)
    latest_ratings.seed(
        create_df(spark, "ratings", [(user_id, 9, 4.0, 100) for user_id in (1, 2, 3)])
    )
    harness.deliver(
        (1, 9, 1.0, 99), (2, 9, 1.0, 100), (3, 9, 2.0, 101), (4, 9, 2.0, None)
    )
    harness.deliver_across_a_crash(
        (1, 9, 5.0, None), (2, 9, 1.5, 100), (3, 9, 9.0, 102)
    )
    assert sorted(latest_ratings.read().drop("movie_id").collect()) == [
        (1, 4.0, 100, "history"),
        (2, 1.5, 100, "live"),
        (3, 2.0, 101, "live"),
        (4, 2.0, None, "live"),
    ]


def test_totals_are_not_double_counted_after_reseed_or_crash(spark, rehearse):
    totals, harness = rehearse(serving.MovieTotals)
    for deliver in (harness.deliver, harness.deliver_across_a_crash):
        totals.seed(create_df(spark, "ratings", [(1, 9, 5.0, 0)]))
        deliver((1, 9, 2.0, None))
    assert to_multiset(totals.read()) == to_multiset([(9, 1, 2, 5.0, 2.0, 3.0)])


@pytest.mark.parametrize("compact_every", [1, None])
def test_table_supports_inline_and_external_compaction(spark, rehearse, compact_every):
    def is_compacted() -> bool:
        return all("/snapshots/" in file for file in totals.read().inputFiles())

    totals, harness = rehearse(serving.MovieTotals, compact_every=compact_every)
    for rating in (2.0, 4.0):
        harness.deliver((1, 9, rating, 0))
        assert is_compacted() == bool(compact_every)
        serving.MovieTotals(spark, totals.folder).table.compact()
    assert is_compacted() and to_multiset(totals.read()) == to_multiset(
        [(9, 0, 2, None, 3.0, 3.0)]
    )


def test_each_partition_respects_rate_limit_and_resumes_after_crash(spark, tmp_path):
    partitions = [0] * 70 + [5] * 9
    messages = [
        (n, partition, utc_datetime(-7 * (n // 2)), None)
        for n, partition in enumerate(partitions)
    ]
    source = FolderTopic(f"{tmp_path}/topic")
    sink = FolderTopic(f"{tmp_path}/outlet")
    source.publish(create_df(spark, "rating_messages", messages))

    def publish_and_crash(batch_df, batch_id):
        sink.publish_batch(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError

    consumer = RateLimitedConsumer(spark, f"{tmp_path}/job", lane_limit=25)
    with pytest.raises(ConnectionError):
        consumer.drain(source, publish_and_crash)
    consumer.drain(source, sink.publish_batch)
    assert to_multiset(sink.read(spark)) == to_multiset(source.read(spark))
    assert sorted(consumer.read().collect()) == [
        (0, 1, 25, 68, 44, 45),
        (0, 2, 25, 45, 21, 20),
        (0, 3, 20, 18, 1, 0),
        (5, 1, 9, 78, 71, 0),
    ]
    with pytest.raises(ValueError, match="can't be kept"):
        consumer.drain(FolderTopic(source.path, "text"), sink.publish_batch)


def test_consumer_batches_multiple_triggers_and_resumes_as_topic_grows(spark, tmp_path):
    messages = [
        (n, 5 if n in (3, 41) else 0, utc_datetime(7 * (n // 2)), None)
        for n in range(42)
    ]
    source = FolderTopic(f"{tmp_path}/topic")
    sink = FolderTopic(f"{tmp_path}/outlet")
    source.publish(create_df(spark, "rating_messages", messages[:13]))

    def publish_and_crash(batch_df, batch_id):
        sink.publish_batch(batch_df, batch_id)
        raise ConnectionError

    consumer = RateLimitedConsumer(
        spark, f"{tmp_path}/job", lane_limit=2, max_batches=2
    )
    with pytest.raises(ConnectionError):
        consumer.drain(source, publish_and_crash)
    source.publish(create_df(spark, "rating_messages", messages[13:]))
    consumer.drain(source, sink.publish_batch)

    ids = [n for n, partition, *_ in messages if partition == 0]
    # The first three triggers ran before the topic grew, so they report the backlog at that time.
    backlogs = [10, 8, 6, *range(32, -1, -2)]
    expected_progress = [
        (0, n + 1, 2, ids[2 * n], ids[2 * n + 1], backlog)
        for n, backlog in enumerate(backlogs)
    ]
    assert sorted(consumer.read().collect()) == [
        *expected_progress,
        (5, 1, 1, 3, 3, 0),
        (5, 4, 1, 41, 41, 0),
    ]
    batch_dirs = [str(path) for path in Path(sink.path).glob("batch-*")]
    expected = [
        (3, 1),
        (41, 4),
        *((message_id, n // 2 + 1) for n, message_id in enumerate(ids)),
    ]
    assert len(batch_dirs) == 3
    assert to_multiset(
        spark.read.parquet(*batch_dirs).select("message_id", "trigger_no")
    ) == to_multiset(expected)


def test_longer_allowed_lateness_drops_fewer_events(spark):
    # The first trigger sets the max event time to 120. The other events' windows end at 120, 108, 60 and 12.
    arrival_and_event_times = [(120, 120), (132, 119), (132, 100), (132, 59), (132, 0)]
    messages = [
        (message_id, 0, utc_datetime(arrival), payload(message_id, 1, 1.0, ts))
        for message_id, (arrival, ts) in enumerate(arrival_and_event_times)
    ]
    events_df = decode_events(create_df(spark, "rating_messages", messages))
    sweep_df = lateness_sweep(
        events_df, bounds=(0, 12, 13, 60, 61, 109), rules=[LOW_RATING]
    )
    assert to_multiset(
        sweep_df.select("lateness_seconds", "n_late", "late_share")
    ) == to_multiset(
        [
            (0, 4, 0.8),
            (12, 3, 0.6),
            (13, 2, 0.4),
            (60, 2, 0.4),
            (61, 1, 0.2),
            (109, 0, 0.0),
        ]
    )
