"""Train the recommender with alternating least squares (ALS).

The same solver handles all data sizes. Initial factors depend only on id and seed, so cluster size,
partitioning and hot key splitting affect the model only through floating-point rounding.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reeltally.recommender.layout import (
    ID_COLUMNS,
    RatingBlocks,
    block_count,
    in_blocks,
    split_hot_users,
)
from reeltally.recommender.least_squares import (
    init_block_vectors,
    solve_blocks,
    replicate_to_blocks,
)
from reeltally.recommender.model import (
    DEFAULT_SETTINGS,
    AlsSettings,
    FactorModel,
    save_model,
)
from reeltally.recommender.panels import Census, RatingPanels, in_panels
from reeltally.recommender.pieces import PIECE_RATINGS
from reeltally.sources.scratch import Workspace, create_scratch_folder

# Iterations between factor checkpoints. Bounds the recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 3

# Each panel adds its own partial sums to every shuffle, so use fewer panels than cores.
_CORES_PER_PANEL = 2

# Concurrent fits share the cores. Cap the divisor so that each fit still spans the cluster.
_MAX_CONCURRENT_FITS = 2

# Large fits use even fewer, multithreaded (wide) panels. More threads per panel would mostly idle.
_CORES_PER_WIDE_PANEL = 4
_MIN_WIDE_PANELS = 3


@dataclass(frozen=True)
class _HotUsers:
    """Ratings of users with too many for one task. `needs` lists the movies each block requires."""

    ratings: DataFrame
    by_user: RatingBlocks
    by_movie: RatingBlocks
    needs: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """The `model` at one iteration and its training errors (`misfits`), which exclude hot users."""

    model: FactorModel
    misfits: DataFrame


@dataclass(frozen=True)
class TrainingSet:
    """Cleaned ratings partitioned for training. Can be reused across fits."""

    panels: RatingPanels
    hot: _HotUsers | None
    n_rows: int

    def fit(
        self, settings: AlsSettings = DEFAULT_SETTINGS, path: str | None = None
    ) -> FactorModel:
        """Fit a model, save it at `path` or in scratch space, and return the reloaded copy."""
        with Workspace() as workspace:
            model = self.snapshots(settings, [settings.iterations], workspace)[0].model
            return save_model(
                model, path or create_scratch_folder(model.users.sparkSession, "model")
            )

    def snapshots(
        self,
        settings: AlsSettings,
        iteration_counts: Sequence[int],
        workspace: Workspace,
    ) -> list[Snapshot]:
        """Run one fit and return a snapshot at each of `iteration_counts`, in ascending order.

        User factors are computed lazily from the movie factors stored in `workspace`.
        """
        panels = self.panels
        hot = self.hot
        reg = settings.reg
        snapshots = []
        partial_sums = panels.first_sums(settings)
        replicated_factors = init_block_vectors(hot.by_movie, settings) if hot else None
        with Workspace() as temp_workspace:
            for iteration in range(1, max(iteration_counts) + 1):
                should_snapshot, stale_tables = (
                    iteration in iteration_counts,
                    temp_workspace.tables(),
                )
                target_workspace = workspace if should_snapshot else temp_workspace
                if hot:
                    partial_sums = partial_sums.union(
                        panels.block_sums(hot.by_movie, replicated_factors, settings)
                    )
                solved_movies = panels.solve_movies(partial_sums, reg)
                if should_snapshot or hot or iteration % _CHECKPOINT_INTERVAL == 0:
                    solved_movies = target_workspace.store(solved_movies)
                    temp_workspace.free(*stale_tables)
                if hot:
                    fixed_factors = hot.needs.join(
                        panels.movie_vectors(solved_movies).drop("n_ratings"), "id"
                    )
                    hot_user_factors = solve_blocks(
                        hot.by_user, fixed_factors, reg, target_workspace
                    )
                    replicated_factors = replicate_to_blocks(hot_user_factors)
                if should_snapshot:
                    user_factors = _select_factors(
                        panels.user_vectors(solved_movies, reg), "user_id"
                    )
                    if hot:
                        user_factors = user_factors.union(
                            _select_factors(hot_user_factors, "user_id")
                        )
                    factors = user_factors, _select_factors(
                        panels.movie_vectors(solved_movies), "movie_id"
                    )
                    model = FactorModel(
                        *factors, replace(settings, iterations=iteration)
                    )
                    snapshots.append(
                        Snapshot(model, panels.misfits(solved_movies, reg))
                    )
                partial_sums = panels.next_sums(solved_movies, settings)
        return snapshots


@contextmanager
def training_set(ratings: DataFrame, n_fits: int = 1) -> Iterator[TrainingSet]:
    """Partition cleaned ratings for `n_fits` concurrent fits, scoped to a ``with`` block."""
    spark = ratings.sparkSession
    ratings = ratings.select(*ID_COLUMNS, "rating")
    census, hot = Census.of(ratings), None
    n_panels, n_threads = _choose_parallelism(spark, census, n_fits)
    n_pieces, (regular_ratings, hot_ratings) = census.piece_count(
        n_panels
    ), split_hot_users(ratings, n_threads)
    with ExitStack() as stack:
        panels = stack.enter_context(
            in_panels(regular_ratings, n_panels, n_pieces, n_threads)
        )
        if hot_ratings is not None:
            workspace = stack.enter_context(Workspace())
            hot_ratings = workspace.store(hot_ratings)
            blocks = stack.enter_context(
                in_blocks(hot_ratings, block_count(spark, hot_ratings.count(), n_fits))
            )
            hot = _HotUsers(hot_ratings, *blocks, workspace.store(blocks[0].needs()))
        yield TrainingSet(panels, hot, census.n_ratings)


def train_als(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    path: str | None = None,
) -> FactorModel:
    """Fit a model on cleaned ratings, save it at `path` or in scratch space, and reload it."""
    with training_set(ratings) as training:
        return training.fit(settings, path)


def _choose_parallelism(
    spark: SparkSession, census: Census, n_fits: int
) -> tuple[int, int]:
    """Return the number of panels per fit and the number of threads per panel.

    A single fit uses wide (multithreaded) panels if the ratings per core fill at least one piece
    and don't exceed the row limit of a single-threaded panel.
    """
    cores = spark.sparkContext.defaultParallelism
    max_panel_rows = census.panel_rows(spark)
    cores_per_panel = min(n_fits, _MAX_CONCURRENT_FITS) * _CORES_PER_PANEL
    n_narrow = block_count(spark, census.n_ratings, cores_per_panel, max_panel_rows)
    if n_fits > 1 or not PIECE_RATINGS <= census.n_ratings / cores <= max_panel_rows:
        return n_narrow, 1
    n_wide = min(
        n_narrow, max(_MIN_WIDE_PANELS, math.ceil(cores / _CORES_PER_WIDE_PANEL))
    )
    return n_wide, math.ceil(cores / n_wide)


def _select_factors(vectors: DataFrame, id_column: str) -> DataFrame:
    return vectors.select("id", "n_ratings", "features").withColumnRenamed(
        "id", id_column
    )
