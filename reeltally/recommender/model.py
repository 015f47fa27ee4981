"""The fitted recommender model: user and movie vectors, keyed by their original 64-bit ids."""

import json
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.functions.vectors import dot
from reeltally.operators.joins import (
    HotKeyCache,
    join_users_and_movies,
    prefilter_lookup,
)
from reeltally.session import run_concurrently
from reeltally.sources.filesystem import (
    join_path,
    exists,
    list_committed_versions,
    read_marker,
    write_marker,
)
from reeltally.sources.parquet_files import SUCCESS_MARKER, overwrite_parquet

VECTOR_COLUMNS = "n_ratings bigint, features array<float>"

_SETTINGS_FILE = "settings.json"


class ModelUnavailableError(RuntimeError):
    """Raised when a path has no complete, readable model."""


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. `reg` is scaled by each vector's rating count; there are no biases."""

    rank: int = 12
    iterations: int = 10
    reg: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}"
            )


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """User and movie factors, keyed by ``user_id`` and ``movie_id``. Both have `VECTOR_COLUMNS`."""

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings

    def factors(self) -> DataFrame:
        """Union all vectors into one table keyed by ``side`` ('user' or 'movie') and ``subject_id``."""
        users, movies = (
            vectors.withColumnRenamed(f"{side}_id", "subject_id").select(
                lit(side).alias("side"), "subject_id", "n_ratings", "features"
            )
            for side, vectors in (("user", self.users), ("movie", self.movies))
        )
        return users.union(movies)

    def narrowed_to(self, pairs: DataFrame) -> "FactorModel":
        """Return a prefiltered model that scores `pairs` identically without a full shuffle."""
        users = prefilter_lookup(self.users, pairs, "user_id")
        return FactorModel(
            users, prefilter_lookup(self.movies, pairs, "movie_id"), self.settings
        )

    def with_vectors(
        self, pairs: DataFrame, how: str = "inner", census: HotKeyCache | None = None
    ) -> DataFrame:
        """Add ``user_features``, ``movie_features`` and their dot product, ``prediction``, to `pairs`.

        ``n_user_ratings`` is the number of ratings the user's vector was fitted on. Models that
        score the same `pairs` can share a hot-key cache through `census`.
        """
        users = self.users.select("user_id", "n_ratings", "features")
        users = users.toDF("user_id", "n_user_ratings", "user_features")
        movies = self.movies.select("movie_id", col("features").alias("movie_features"))
        prediction = dot("user_features", "movie_features", self.settings.rank).cast(
            "float"
        )
        joined = join_users_and_movies(pairs, users, movies, how, census)
        return joined.withColumn("prediction", prediction)


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add an unclipped ``prediction`` to `pairs`, dropping rows with an unknown user or movie."""
    return model.with_vectors(pairs).select(*pairs.columns, "prediction")


def save_model(model: FactorModel, path: str) -> FactorModel:
    """Save `model` as the latest version at `path`, and return the reloaded copy.

    Each save writes a new version directory and commits it by writing the settings file last.
    Until then, or if the save fails, `load_model` returns the previous version. Readers that
    already loaded the previous version can keep using it.
    """
    spark = model.users.sparkSession
    version_dir = _version_folder(path, max(_list_versions(spark, path), default=0) + 1)
    users, movies = run_concurrently(
        spark,
        lambda: overwrite_parquet(model.users, join_path(version_dir, "users")),
        lambda: overwrite_parquet(model.movies, join_path(version_dir, "movies")),
    )
    write_marker(
        spark,
        join_path(version_dir, _SETTINGS_FILE),
        json.dumps(asdict(model.settings)),
    )
    return FactorModel(users, movies, model.settings)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest model at `path`. Raises `ModelUnavailableError` if missing or unreadable."""
    versions = _list_versions(spark, path)
    if not versions:
        raise ModelUnavailableError(f"No saved model at {path}")
    version_dir = _version_folder(path, versions[-1])

    def read_vectors(side: str) -> DataFrame:
        table_path = join_path(version_dir, f"{side}s")
        if not exists(spark, join_path(table_path, SUCCESS_MARKER)):
            raise ModelUnavailableError(
                f"The model at {version_dir} has lost its {side} vectors"
            )
        return spark.read.parquet(table_path).select(
            f"{side}_id", "n_ratings", "features"
        )

    try:
        settings = AlsSettings(
            **json.loads(read_marker(spark, join_path(version_dir, _SETTINGS_FILE)))
        )
        return FactorModel(read_vectors("user"), read_vectors("movie"), settings)
    except (Py4JJavaError, PySparkException, TypeError, ValueError) as error:
        raise ModelUnavailableError(
            f"The model at {version_dir} is unreadable"
        ) from error


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return list_committed_versions(spark, path, "version", _SETTINGS_FILE)


def _version_folder(path: str, version: int) -> str:
    return join_path(path, f"version={version}")
