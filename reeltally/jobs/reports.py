"""Reports on historical ratings. Each report overwrites its previous Parquet output."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from reeltally.functions.stars import round_for_display
from reeltally.operators import activity, bursts
from reeltally.operators.genres import genre_ratings
from reeltally.operators.release_years import decade_ratings, year_ratings
from reeltally.operators.totals import row_count
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import join_path
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.sources.scratch import materialize


def write_genre_year_report(
    ratings: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Write rating counts and means by genre, release year and decade, partitioned by ``section``.

    ``display_avg`` is the mean rounded to three decimal places. One query writes all sections, so
    they share a single scan of the ratings.
    """
    sections = [
        _build_section(
            "genre", genre_ratings(ratings, movies), "genre", -col("avg_rating")
        ),
        _build_section("year", year_ratings(ratings, movies), "release_year"),
        _build_section("decade", decade_ratings(ratings, movies), "release_decade"),
    ]
    section_window = Window.partitionBy("section").orderBy("position", "label")
    report = reduce(DataFrame.unionByName, sections).select(
        "section",
        "label",
        row_number().over(section_window).alias("rank_no"),
        "n_ratings",
        "avg_rating",
        round_for_display(col("avg_rating")).alias("display_avg"),
    )
    return overwrite_parquet(report, output, partition_by=["section"])


def write_activity_distribution(ratings: DataFrame, output: str) -> DataFrame:
    """Write a histogram of daily rating counts per user, using log-spaced bins."""
    return overwrite_parquet(
        activity.activity_histogram(activity.count_ratings_per_user_day(ratings)),
        output,
    )


def write_anomaly_report(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    k: int = 12,
    rule: bursts.BurstRule = bursts.DEFAULT_BURST_RULE,
) -> DataFrame:
    """Scan ratings for abuse and return the `k` most severe bursts and `k` most active user-days.

    Under `output`, writes that ranking to ``worst``, all bursts to ``bursts``, the daily history of
    the top burst's movie to ``timeline``, and the burst count and user-day quantiles to ``summary``.
    """
    spark = ratings.sparkSession

    def make_write_task(name: str, df: DataFrame):
        return lambda: overwrite_parquet(df, join_path(output, name))

    detected_bursts, user_day_counts = run_concurrently(
        spark,
        make_write_task(
            "bursts", bursts.detect_rating_drop_bursts(ratings, movies, rule)
        ),
        lambda: materialize(activity.count_ratings_per_user_day(ratings)),
    )
    summary = activity.activity_summary(user_day_counts).withColumn(
        "n_bursts", row_count(detected_bursts).scalar()
    )
    top_anomalies, *_ = run_concurrently(
        spark,
        make_write_task(
            "worst", _get_top_anomalies(detected_bursts, user_day_counts, k)
        ),
        make_write_task("timeline", bursts.burst_timeline(ratings, detected_bursts)),
        make_write_task("summary", summary),
    )
    return top_anomalies


def _build_section(
    name: str, totals: DataFrame, label_col: str, sort_key: Column | None = None
) -> DataFrame:
    """Build a report section with one row per label and a ``position`` sort key for ranking."""
    return totals.select(
        lit(name).alias("section"),
        col(label_col).cast("string").alias("label"),
        (col(label_col) if sort_key is None else sort_key)
        .cast("double")
        .alias("position"),
        "n_ratings",
        "avg_rating",
    )


def _get_top_anomalies(
    detected_bursts: DataFrame, user_day_counts: DataFrame, k: int
) -> DataFrame:
    movie_anomalies = bursts.top_bursts(detected_bursts, k).withColumns(
        {"section": lit("burst"), "subject_id": col("movie_id")}
    )
    user_anomalies = activity.top_user_days(user_day_counts, k).withColumns(
        {"section": lit("user_day"), "subject_id": col("user_id")}
    )
    return movie_anomalies.unionByName(user_anomalies, allowMissingColumns=True).select(
        "section", "rank_no", "subject_id", "title", "rating_date", "n_ratings", "score"
    )
