"""Abuse detection queries over the rating history and the stored topic."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.reports import write_activity_distribution, write_anomaly_report
from reeltally.operators import activity, alerts, bursts, lateness, suspects
from reeltally.plans.inputs import load_decoded_events
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.tables import read_table, read_tables


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per user and day."""
    return activity.count_ratings_per_user_day(read_table(spark, data_dir, "ratings"))


def top_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 user-days with the most ratings."""
    return activity.top_user_days(user_daily_activity(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p95, p99 and maximum rating count per user-day."""
    return activity.activity_summary(user_daily_activity(spark, data_dir))


def activity_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log-spaced histogram of rating counts per user-day."""
    ratings = read_table(spark, data_dir, "ratings")
    return write_activity_distribution(
        ratings, create_scratch_folder(spark, "histogram")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's median, p95 and p99 rating count per user-day."""
    return activity.approx_yearly_quantiles(user_daily_activity(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per month, per year and overall."""
    return activity.approx_distinct_raters(read_table(spark, data_dir, "ratings"))


def heavy_rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every user-day above the 99th percentile, to distinguish bots from power users."""
    return activity.heavy_rater_profiles(read_table(spark, data_dir, "ratings"))


def rating_drop_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a well-rated movie received many unusually low ratings."""
    return bursts.detect_rating_drop_bursts(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most severe bursts with all their metrics."""
    return bursts.top_bursts(rating_drop_bursts(spark, data_dir))


def burst_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rating history of the movie with the most severe burst."""
    ratings = read_table(spark, data_dir, "ratings")
    return bursts.burst_timeline(ratings, rating_drop_bursts(spark, data_dir))


def rating_anomaly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of the 12 most severe bursts and 12 most active user-days."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return write_anomaly_report(
        ratings, movies, create_scratch_folder(spark, "anomalies")
    )


def burst_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users involved in each burst, flagging those first seen on that day."""
    ratings = read_table(spark, data_dir, "ratings")
    return suspects.find_burst_participants(
        ratings, rating_drop_bursts(spark, data_dir)
    )


def abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group burst participants into rings connected by shared bursts."""
    ratings = read_table(spark, data_dir, "ratings")
    return suspects.find_abuse_rings(ratings, rating_drop_bursts(spark, data_dir))


def abuse_adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating with and without burst days and user floods."""
    return suspects.adjusted_movie_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def abuse_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts by applying the live monitor's rules to the full rating history."""
    return alerts.all_alerts(read_table(spark, data_dir, "ratings"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each rule would raise for different window lengths and thresholds."""
    return alerts.sweep_thresholds(load_decoded_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that the monitor's watermark can drop."""
    return lateness.find_late_events(load_decoded_events(spark, data_dir))


def lateness_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each rule would drop with a shorter or longer allowed lateness."""
    return lateness.lateness_sweep(load_decoded_events(spark, data_dir))


def alert_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alerts that the monitor emitted in each trigger, including repeated alerts."""
    return lateness.alert_history(load_decoded_events(spark, data_dir))
