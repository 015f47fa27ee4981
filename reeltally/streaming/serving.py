"""Serving tables that combine the batch history with the live stream.

The streaming queries are stateless, so late events are never dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide
from pyspark.sql.streaming import DataStreamWriter

from reeltally.operators.cleaning import clean_ratings, is_valid_rating
from reeltally.recommender.model import load_model, predict_ratings
from reeltally.sources.merge_table import MergeTable
from reeltally.sources.tables import SCHEMAS
from reeltally.streaming.job import StreamJob, cached

_TOTAL_COLUMNS = ("n_history", "history_sum", "n_live", "live_sum")


@dataclass(frozen=True)
class LatestRatings(StreamJob):
    """The latest valid rating for each user and movie.

    Null timestamps rank lowest. Ties are broken in favor of live ratings, then higher ratings.
    The merge takes a maximum, so it is unaffected by event order or duplicates.
    """

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the table from historical ratings, unless it is already seeded."""
        self.table.seed(_with_origin(ratings, "history"))

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        updates = _with_origin(events, "live")
        return {"ratings": updates.writeStream.foreachBatch(self.table.merge_batch)}

    @property
    def table(self) -> MergeTable:
        """The underlying table of latest ratings."""
        schema = f"{SCHEMAS['ratings']}, origin string"
        return self._merge_table("ratings", schema, _get_latest_ratings)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class MovieTotals(StreamJob):
    """Per-movie counts and means of valid ratings: historical, live and combined."""

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the table from historical totals, unless it is already seeded."""
        self.table.seed(_ratings_to_totals(_with_origin(ratings, "history")))

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        increments = _ratings_to_totals(_with_origin(events, "live"))
        return {"totals": increments.writeStream.foreachBatch(self.table.merge_batch)}

    @property
    def table(self) -> MergeTable:
        """The underlying table of counts and sums."""
        schema = "movie_id bigint, n_history bigint, history_sum double, n_live bigint, live_sum double"
        return self._merge_table("totals", schema, _sum_totals_by_movie)

    def read(self) -> DataFrame:
        n_history, history_sum, n_live, live_sum = map(col, _TOTAL_COLUMNS)
        return self.table.read().select(
            "movie_id",
            n_history,
            n_live,
            try_divide(history_sum, n_history).alias("history_avg"),
            try_divide(live_sum, n_live).alias("live_avg"),
            ((history_sum + live_sum) / (n_history + n_live)).alias("avg_rating"),
        )


@dataclass(frozen=True)
class EventScores(StreamJob):
    """Valid ratings with the saved model's prediction and the residual, ``surprise``.

    The model is loaded when the job starts, and isn't needed to read the scores. Events whose user
    or movie is unknown to the model are dropped.
    """

    model_path: str = ""

    def sinks(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        model = load_model(self.spark, self.model_path)
        valid_events = events.where(is_valid_rating())
        residual = col("rating").cast("double") - col("prediction")

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                scored = predict_ratings(model.narrowed_to(batch), batch)
                self._scores.write_batch(
                    scored.withColumn("surprise", residual), batch_id
                )

        ratings = valid_events.select("message_id", "user_id", "movie_id", "rating")
        return {"scores": ratings.writeStream.foreachBatch(score_batch)}

    def read(self) -> DataFrame:
        return self._scores.read()

    @property
    def _scores(self) -> MergeTable:
        schema = (
            "message_id bigint, user_id bigint, movie_id bigint, rating float, prediction float, "
            "surprise double"
        )
        return self._merge_table("scores", schema)


def _with_origin(ratings: DataFrame, origin: str) -> DataFrame:
    return clean_ratings(ratings, keep_ts=True).withColumn("origin", lit(origin))


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie.

    Structs compare field by field with nulls lowest, and 'live' sorts above 'history'.
    """
    latest = F.max(struct("ts", "origin", "rating")).alias("winner")
    latest_by_key = ratings.groupBy("user_id", "movie_id").agg(latest)
    return latest_by_key.select(
        "user_id", "movie_id", "winner.rating", "winner.ts", "winner.origin"
    )


def _ratings_to_totals(ratings: DataFrame) -> DataFrame:
    is_live = (col("origin") == "live").cast("int")
    rating = col("rating").cast("double")
    increments = ratings.select(
        "movie_id", 1 - is_live, (1 - is_live) * rating, is_live, is_live * rating
    )
    return increments.toDF("movie_id", *_TOTAL_COLUMNS)


def _sum_totals_by_movie(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
