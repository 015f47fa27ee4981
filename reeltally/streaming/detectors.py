"""Streaming detectors for anomalies that the monitor's fixed windows miss."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.stars import finite_rating
from reeltally.functions.times import SECONDS_PER_DAY, floor_to_window, to_utc_date
from reeltally.operators.alerts import LATENESS_SECONDS, USER_FLOOD
from reeltally.operators.bursts import (
    DEFAULT_BURST_RULE,
    BurstRule,
    burst_score,
    movie_baselines,
)
from reeltally.operators.ranking import top_k_per_group
from reeltally.sources.filesystem import join_path, is_empty
from reeltally.sources.merge_table import MergeTable
from reeltally.sources.parquet_files import overwrite_parquet
from reeltally.streaming.clock import bound_lateness, clock_window, window_start
from reeltally.streaming.job import ClockedJob, StreamJob, cached


@dataclass(frozen=True)
class FloodSessions(ClockedJob):
    """Reports each user flood once: a session of `min_events` or more, at most `gap_seconds` apart.

    To avoid skew from bots, events are pre-aggregated per second before the shuffle and sessionized
    within time slices of `slice_seconds`. Sessions that cross slice boundaries are merged on read.
    """

    gap_seconds: int = USER_FLOOD.window_seconds
    min_events: int = USER_FLOOD.min_count
    lateness_seconds: int = LATENESS_SECONDS
    slice_seconds: int = 3_600

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        watermarked = bound_lateness(
            events.where(USER_FLOOD.applies()), self.lateness_seconds
        )
        sliced = watermarked.withColumn(
            "slice_start", floor_to_window(col("ts"), self.slice_seconds)
        )
        session_window = F.session_window("clock", f"{self.gap_seconds} seconds")
        sessions = sliced.groupBy("user_id", "slice_start", session_window).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_events"),
        )
        candidates = sessions.drop("slice_start", "session_window").where(
            self._may_be_part_of_flood()
        )
        return {"sessions": self._append_to("runs", candidates)}

    def read(self) -> DataFrame:
        """Return both closed and open flood sessions."""
        user_window = Window.partitionBy("user_id").orderBy("first_ts")
        gap = col("first_ts") - lag("last_ts").over(user_window)
        sessions = (
            self._runs().where(self._may_be_part_of_flood()).withColumn("pause", gap)
        )
        flood_no = count_if(col("pause") > self.gap_seconds).over(user_window)
        floods = (
            sessions.withColumn("flood_no", flood_no)
            .groupBy("user_id", "flood_no")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_events").alias("n_events"),
            )
        )
        return floods.drop("flood_no").where(col("n_events") >= self.min_events)

    def _runs(self) -> DataFrame:
        """Union open sessions from the state store with closed sessions from the output table.

        Deduplicate, since an in-flight trigger may have written a session still in committed state.
        """
        schema = "user_id bigint, first_ts bigint, last_ts bigint, n_events bigint"
        checkpoint = self.checkpoint("sessions")
        if is_empty(self.spark, join_path(checkpoint, "commits")):
            return self._appended("runs", schema)
        state = self.spark.read.format("statestore").load(checkpoint)
        agg_columns = state.select("value.*").columns[-3:]
        open_sessions = state.select(
            "key.user_id", *(col("value")[name] for name in agg_columns)
        )
        return self._appended("runs", schema).union(open_sessions).distinct()

    def _may_be_part_of_flood(self) -> Column:
        """Check whether a session has enough events or could continue across a slice boundary."""
        start_offset, end_offset = (
            pmod(name, self.slice_seconds) for name in ("first_ts", "last_ts")
        )
        near_boundary = (start_offset < self.gap_seconds) | (
            end_offset + self.gap_seconds >= self.slice_seconds
        )
        return (col("n_events") >= self.min_events) | near_boundary


@dataclass(frozen=True)
class DailyDrops(ClockedJob):
    """Detects rating drops by comparing each movie's daily mean with its historical baseline.

    A day is re-evaluated on every update, so a burst is retracted if later ratings raise its mean.
    """

    rule: BurstRule = DEFAULT_BURST_RULE
    lateness_seconds: int = 3 * SECONDS_PER_DAY

    def seed(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Write each catalog movie's historical mean. Must be called before the first run."""
        overwrite_parquet(
            movie_baselines(ratings, movies), join_path(self.folder, "baselines")
        )

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        baselines = self.spark.read.parquet(join_path(self.folder, "baselines"))
        ratings = events.select(
            "movie_id", "ts", finite_rating().alias("stars")
        ).dropna()
        daily_stats = (
            bound_lateness(ratings, self.lateness_seconds)
            .groupBy("movie_id", clock_window(SECONDS_PER_DAY))
            .agg(count("*").alias("n_ratings"), avg("stars").alias("day_avg"))
            .where(col("n_ratings") >= self.rule.min_ratings)
            .withColumn("rating_date", to_utc_date(window_start()))
        )

        def evaluate_batch(updated_stats: DataFrame, batch_id: int) -> None:
            with cached(updated_stats):
                with_baselines = updated_stats.join(baselines, "movie_id").drop(
                    "window", "movie_count"
                )
                self.table.write_batch(
                    with_baselines.withColumn("is_burst", self.rule.holds()), batch_id
                )

        return {
            "days": daily_stats.writeStream.outputMode("update").foreachBatch(
                evaluate_batch
            )
        }

    @property
    def table(self) -> MergeTable:
        """The latest evaluation for each movie and day with enough ratings."""
        schema = (
            "movie_id bigint, rating_date date, title string, n_ratings bigint, day_avg double, "
            "movie_avg double, is_burst boolean"
        )
        return self._merge_table("days", schema, _get_latest_evaluations)

    def read(self) -> DataFrame:
        """Return the movie-days currently flagged as bursts, with their scores."""
        bursts = self.table.read().where("is_burst").drop("is_burst")
        return bursts.withColumn("score", burst_score())


@dataclass(frozen=True)
class HotMovies(StreamJob):
    """Detects each day's heavy-hitter movies using `n_counters` counters per day.

    Each day is stored as a Misra-Gries summary, which merges across triggers with no accuracy loss
    (Agarwal et al., "Mergeable Summaries", PODS 2012). With e = N / (n_counters + 1) for a day of
    N events, counts are underestimated by at most e. Movies with at least 2e events are always
    reported, and those with fewer than e never are.
    """

    n_counters: int = 999

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        movie_or_total_key = explode(array("movie_id", lit(None)))
        increments = events.dropna(subset=["movie_id", "ts"]).select(
            to_utc_date(col("ts")).alias("rating_date"),
            movie_or_total_key.alias("movie_id"),
            lit(1).alias("n"),
        )
        return {"tallies": increments.writeStream.foreachBatch(self.table.merge_batch)}

    @property
    def table(self) -> MergeTable:
        """The daily counters. The row with a null ``movie_id`` holds the day's exact total."""
        schema = "rating_date date, movie_id bigint, n bigint"
        return self._merge_table("counters", schema, self._shrink)

    def read(self) -> DataFrame:
        day_total = F.max("n").over(Window.partitionBy("rating_date"))
        counters = self.table.read().select(
            "rating_date",
            "movie_id",
            day_total.alias("n_day_events"),
            col("n").alias("approx_events"),
        )
        is_hot = col("approx_events") * (self.n_counters + 1) >= col("n_day_events")
        return counters.where(col("movie_id").isNotNull() & is_hot)

    def _shrink(self, partial_counts: DataFrame) -> DataFrame:
        """Sum the counters, subtract the (n_counters + 1)-th largest, and keep positive results."""
        summary_keys = ["rating_date", "is_total"]
        cutoff_rank = self.n_counters + 1
        counters = partial_counts.groupBy("rating_date", "movie_id").agg(
            F.sum("n").alias("n")
        )
        counters = counters.withColumn("is_total", col("movie_id").isNull())
        top_counters = top_k_per_group(
            counters, summary_keys, cutoff_rank, [desc("n"), "movie_id"]
        )
        decrement = F.max(when(col("rank_no") == cutoff_rank, col("n")).otherwise(0))
        adjusted_count = (
            col("n") - decrement.over(Window.partitionBy(*summary_keys))
        ).alias("n")
        return top_counters.select("rating_date", "movie_id", adjusted_count).where(
            col("n") > 0
        )


def _get_latest_evaluations(verdicts: DataFrame) -> DataFrame:
    """Return the latest evaluation per movie and day, using ``n_ratings`` as it only increases."""
    group_keys = ["movie_id", "rating_date"]
    evaluation = struct("title", "n_ratings", "day_avg", "movie_avg", "is_burst")
    latest = verdicts.groupBy(*group_keys).agg(
        max_by(evaluation, "n_ratings").alias("verdict")
    )
    return latest.select(*group_keys, "verdict.*")
