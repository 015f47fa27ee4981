"""Tests for reports and batch detectors, using inputs small enough to verify by hand."""

import pytest

from reeltally.jobs import reports
from reeltally.operators import activity, bursts, release_years, suspects
from reeltally.operators.alerts import all_alerts
from reeltally.operators.lateness import find_late_events
from reeltally.operators.ranking import top_k
from reeltally.session import session_settings
from tests.support import SECONDS_PER_DAY, utc_datetime, to_multiset, create_df


def make_daily_ratings(movie_id: int, day: int | None, *scores: float) -> list[tuple]:
    return [
        (None, movie_id, score, None if day is None else day * SECONDS_PER_DAY)
        for score in scores
    ]


def create_user_days_df(spark, *rating_counts: int):
    return create_df(spark, "n_ratings bigint", zip(rating_counts))


def test_genre_report_weights_by_rating_count_and_overwrites_output(spark, tmp_path):
    movies = [
        (1, "A (1999)", "X|Y"),
        (2, "B (1990)", "X"),
        (3, "C (1919)", "(no genres listed)"),
    ]
    rows = (
        make_daily_ratings(1, 0, 5, 5, 4)
        + make_daily_ratings(2, 0, 1)
        + make_daily_ratings(3, 0, 2)
        + make_daily_ratings(404, 0, 1)
    )
    ratings = create_df(spark, "ratings", rows)
    stale_movies = [(1, "A (1950)", "Z")]
    for catalog in (stale_movies, movies):
        reports.write_genre_year_report(
            ratings, create_df(spark, "movies", catalog), str(tmp_path)
        )
    report_df = spark.read.parquet(str(tmp_path))
    assert to_multiset(
        report_df.select("section", "rank_no", "label", "n_ratings", "display_avg")
    ) == to_multiset(
        [
            ("genre", 1, "Y", 3, 4.667),
            ("genre", 2, "X", 4, 3.75),
            ("year", 1, "1990", 1, 1.0),
            ("year", 2, "1999", 3, 4.667),
            ("decade", 1, "1990", 4, 3.75),
        ]
    )


@pytest.mark.parametrize("k", [3, 1_000])
def test_top_k_ranks_in_order_even_when_k_exceeds_row_count(spark, k):
    values = (
        spark.range(500, numPartitions=7).selectExpr("id * 37 % 50 AS value").distinct()
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_df = top_k(values, k, ["value"])
        assert to_multiset(top_df.union(top_df)) == to_multiset(
            [*enumerate(range(50)[:k], start=1)] * 2
        )


def test_burst_must_meet_all_three_thresholds(spark):
    histories = {
        "burst": ([4] * 70, [2] * 30),
        "too few": ([4] * 70, [2] * 29),
        "not well rated": ([4] * 70, [1] * 30),
        "drops by just under 0.8": ([5] * 24, [3] * 24 + [4] * 6),
        "rises": ([3] * 70, [5] * 30),
    }
    rows = make_daily_ratings(404, None, *[4] * 70) + make_daily_ratings(
        404, 1, *[2] * 30
    )
    for movie_id, (baseline_scores, day_scores) in enumerate(histories.values()):
        rows += make_daily_ratings(
            movie_id, None, *baseline_scores
        ) + make_daily_ratings(movie_id, -1, *day_scores)
    movies = create_df(
        spark, "movies", [(n, title, None) for n, title in enumerate(histories)]
    )
    (burst,) = bursts.detect_rating_drop_bursts(
        create_df(spark, "ratings", rows), movies
    ).collect()
    assert (burst.title, str(burst.rating_date)) == ("burst", "1969-12-31")
    assert burst[3:] == pytest.approx((30, 2.0, 3.4, 1.4, 0.3, 42.0))


def test_anomaly_report_writes_summary_and_timeline(spark, tmp_path):
    rows = (
        make_daily_ratings(1, 0, *[4] * 70)
        + make_daily_ratings(1, 1, *[2] * 30)
        + make_daily_ratings(1, 2, None)
    )
    for user_id, n_ratings in enumerate([1, 1, 2, 4, 10, 100]):
        rows += [(user_id, None, None, 0)] * n_ratings
    movies = create_df(spark, "movies", [(1, "A", None)])
    reports.write_anomaly_report(
        create_df(spark, "ratings", rows), movies, str(tmp_path)
    )
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    assert tuple(summary) == pytest.approx((6, 3.0, 77.5, 95.5, 100, 1))
    timeline = (
        spark.read.parquet(f"{tmp_path}/timeline").orderBy("rating_date").collect()
    )
    assert [(day.n_ratings, day.day_avg) for day in timeline] == [
        (70, 4.0),
        (30, 2.0),
        (0, None),
    ]


@pytest.mark.parametrize(
    ("sizes", "n_bins", "filled"),
    [
        ((1, 1, 2, 4, 10, 100), 49, {1: 2, 8: 1, 15: 1, 25: 1, 49: 1}),
        ((2, 8, 64, 128), 49, {8: 1, 22: 1, 43: 1, 49: 1}),
        ((1, 1), 1, {1: 2}),
    ],
    ids=["heavy tail", "right on the edges", "all alike"],
)
def test_histogram_bins(spark, sizes, n_bins, filled):
    bins = activity.activity_histogram(create_user_days_df(spark, *sizes)).collect()
    assert len(bins) == n_bins
    assert {row.bin_no: row.n_user_days for row in bins if row.n_user_days} == filled


@pytest.mark.parametrize("stars", [1.0, 0.5])
def test_low_rating_alert_requires_exactly_one_star(spark, stars):
    rows = [(user_id, 9, stars, -1) for user_id in range(5)] + [
        (0, n, 3.0, -12) for n in range(5)
    ]
    expected = [("user_flood", 0, -12, 0, 6)] + [("low_rating", 9, -12, 0, 5)] * (
        stars == 1.0
    )
    assert to_multiset(
        all_alerts(create_df(spark, "ratings", [*rows, (0, 9, stars, 0)]))
    ) == to_multiset(expected)


def test_rule_watermark_carries_over_days_without_events(spark):
    schema = "message_id bigint, arrived_at timestamp, user_id bigint, ts bigint"
    rows = [
        (1, utc_datetime(0), 1, 120),
        (2, utc_datetime(11), 1, 0),
        (3, utc_datetime(3 * SECONDS_PER_DAY), 1, 107),
        (4, utc_datetime(SECONDS_PER_DAY), 1, 108),
    ]
    events = create_df(spark, schema, rows).selectExpr(
        "*", "bigint(1) movie_id", "float(4) rating"
    )
    assert to_multiset(find_late_events(events)) == to_multiset(
        [("user_flood", 3, 1, 96, 13)]
    )


def test_abuse_rings_merge_transitively_across_bursts(spark):
    user_groups = [[9, 8], [8, 7], [7, 30], [30, 2], [50], [60, 61]]
    rows = [
        (user_id, n, 1.0, 0) for n, group in enumerate(user_groups) for user_id in group
    ] + [(50, 0, 1.5, 0)]
    ratings = create_df(spark, "ratings", rows)
    bursts_df = ratings.selectExpr(
        "movie_id", "date'1970-01-01' AS rating_date"
    ).distinct()
    rings = suspects.find_abuse_rings(ratings, bursts_df).collect()
    assert {row.user_id: (row.ring_id, row.ring_size) for row in rings} == (
        dict.fromkeys([2, 7, 8, 9, 30], (2, 5))
        | {50: (50, 1), 60: (60, 2), 61: (60, 2)}
    )


def test_ratings_by_age_covers_all_years_and_groups_prerelease_ratings(spark):
    movies = [(1, "Old (1900)", None), (2, "New (2019)", None), (3, "No year", None)]
    ratings = (
        make_daily_ratings(1, 0, 4.0, 5.0)
        + make_daily_ratings(1, 365, 3.0)
        + make_daily_ratings(1, None, 1.0)
    )
    ratings += (
        make_daily_ratings(2, 0, 1.0)
        + make_daily_ratings(2, 365, 2.0)
        + make_daily_ratings(3, 0, 5.0)
    )
    inputs = create_df(spark, "ratings", ratings), create_df(spark, "movies", movies)
    assert to_multiset(release_years.ratings_by_age(*inputs)) == to_multiset(
        [
            (70, False, 1, 2, 4.5, 0.5),
            (71, False, 1, 1, 3.0, -1.0),
            (None, True, 1, 2, 1.5, 0.0),
        ]
    )
