"""Tests that rollover moves live ratings into the history exactly once, even if interrupted."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from reeltally import cli
from reeltally.operators.events import EVENT_COLUMNS
from reeltally.streaming.rollover import (
    RETIRED,
    RatingHistory,
    RollingArchive,
    roll_over,
)
from tests.support import SECONDS_PER_DAY, utc_datetime, to_multiset, create_df
from tests.test_streaming import StreamJobHarness

HISTORICAL_RATING = (9, None, 7.0, None)
FIRST = (1, 2, 3.0, 5 * SECONDS_PER_DAY)
SECOND = (1, 2, 4.0, 0)
THIRD = (3, 4, 5.0, -1)


@pytest.fixture
def stores(spark, tmp_path):
    """Create a one-rating history and an archive with two triggers on day 0 and one on day 1."""
    archive = RollingArchive(spark, str(tmp_path / "archive"))
    history = RatingHistory(spark, str(tmp_path / "history"))
    history.seed(create_df(spark, "ratings", [HISTORICAL_RATING]))
    harness = StreamJobHarness(archive, tmp_path / "topic")
    harness.deliver(FIRST, FIRST, (1, 2, 5.5, 0), "ping")
    harness.deliver(FIRST, arrival=SECONDS_PER_DAY - 1)
    harness.deliver(SECOND, arrival=SECONDS_PER_DAY)
    return archive, history, harness


def read_stored_events(store):
    return to_multiset(store.read().select(*EVENT_COLUMNS))


def test_completed_days_roll_over_once_and_their_batch_folders_can_be_deleted(stores):
    archive, history, harness = stores
    rollover = roll_over(archive, history, utc_datetime(SECONDS_PER_DAY))
    assert rollover.first_live_batch == 2
    assert len(list(Path(history.path).glob("load_no=1/part-*"))) == 1
    for batch_id in range(rollover.first_live_batch):
        shutil.rmtree(Path(archive.folder, "events", f"batch_id={batch_id}"))
    for cutoff in (datetime(1970, 1, 2), utc_datetime(0)):
        assert roll_over(archive, history, cutoff) == rollover
    assert (read_stored_events(history), read_stored_events(archive)) == (
        to_multiset([HISTORICAL_RATING, *[FIRST] * 3]),
        to_multiset([SECOND]),
    )

    harness.deliver_across_a_crash(THIRD)
    assert read_stored_events(archive) == to_multiset([SECOND, THIRD])
    roll_over(archive, history, utc_datetime(SECONDS_PER_DAY))
    assert (read_stored_events(history), read_stored_events(archive)) == (
        to_multiset([HISTORICAL_RATING, *[FIRST] * 3, THIRD]),
        to_multiset([SECOND]),
    )


@pytest.mark.parametrize("load_is_whole", [False, True])
def test_interrupted_rollover_completes_on_next_run(stores, load_is_whole):
    archive, history, harness = stores
    original_record = RollingArchive.record

    def fail_before_retiring(self, rollover, step):
        if step == RETIRED:
            raise InterruptedError
        original_record(self, rollover, step)

    with patch.object(RollingArchive, "record", fail_before_retiring):
        with pytest.raises(InterruptedError):
            roll_over(archive, history, utc_datetime(SECONDS_PER_DAY))
    if not load_is_whole:
        Path(history.path, "load_no=1", "_SUCCESS").unlink()
    assert read_stored_events(archive) == to_multiset([*[FIRST] * 3, SECOND])

    harness.deliver(THIRD)
    roll_over(archive, history, utc_datetime(2 * SECONDS_PER_DAY))
    assert read_stored_events(history) == to_multiset(
        [HISTORICAL_RATING, *[FIRST] * 3, SECOND, THIRD]
    )
    assert not read_stored_events(archive)


def test_rollover_command_summarizes_each_store(spark, stores):
    archive, history, _ = stores
    assert to_multiset(
        cli.rollover(spark, archive.folder, history.path, "1970-01-02")
    ) == to_multiset(
        [
            ("warehouse", "undated", 1, 0, 7.0),
            ("warehouse", "1970-01-06", 3, 3, 9.0),
            ("archive", "1970-01-01", 1, 1, 4.0),
        ]
    )
