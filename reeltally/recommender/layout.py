"""Block partitioning of ratings for algorithms that alternate between users and movies."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, pmod

from reeltally.operators.joins import HotKeys
from reeltally.session import run_concurrently
from reeltally.settings import max_rows_per_key

ID_COLUMNS = ("user_id", "movie_id")

# Below this many ratings, the overhead of an extra task outweighs the parallelism gained.
_MIN_BLOCK_ROWS = 80_000

# Blocks are solved in memory, where a rating plus its vector takes the space of this many rows.
_RATING_WEIGHT = 4


@dataclass(frozen=True)
class BlockLayout:
    """Ratings partitioned by ``block``. `place` routes per-`key` values to the blocks using them."""

    key: str
    place: Callable[[DataFrame], DataFrame]
    n_blocks: int
    rows: DataFrame
    has_split_ids: bool = False

    def join(self, values: DataFrame) -> DataFrame:
        """Join the ratings to `values`, which has one row per id. Only `values` is shuffled.

        If `values` was computed per ``block`` and still has that column, it is not repartitioned.
        """
        if "block" not in values.columns:
            values = self.place(values).repartitionById(self.n_blocks, "block")
        return self.rows.join(values.hint("shuffle_hash"), ["block", self.key])


@dataclass(frozen=True)
class RatingBlocks:
    """Cached ratings for one side, partitioned by ``block``, with one row per block and ``id``.

    Each row holds arrays of ``rating``, ``other_id`` and ``other_block`` (the rating's block on the
    other side). Hot ids are sharded across blocks and flagged ``is_split``, so no array exceeds
    the block size.
    """

    rows: DataFrame
    n_blocks: int
    has_split_ids: bool

    def needs(self) -> DataFrame:
        """Return each ``block`` with every distinct other-side ``id`` its ratings reference."""
        return (
            self.rows.select("block", explode("other_id"))
            .toDF("block", "id")
            .distinct()
        )

    def meet(self, vectors: DataFrame) -> PandasCogroupedOps:
        """Cogroup the ratings with `vectors` by ``block``. Only `vectors` is shuffled."""
        grouped_vectors = vectors.repartitionById(self.n_blocks, "block").groupBy(
            "block"
        )
        return self.rows.groupBy("block").cogroup(grouped_vectors)


def block_count(
    spark: SparkSession,
    n_ratings: int,
    cores_per_block: int = 1,
    max_block_rows: int | None = None,
) -> int:
    """Choose a block count that limits block size and targets one block per `cores_per_block` cores.

    Vectors are replicated to every block that needs them, so concurrent fits share the cores.
    `max_block_rows` defaults to the number of ratings that can be solved in memory.
    """
    task_slots = math.ceil(spark.sparkContext.defaultParallelism / cores_per_block)
    parallel_tasks = min(task_slots, 1 + n_ratings // _MIN_BLOCK_ROWS)
    if max_block_rows is None:
        max_block_rows = max_rows_per_key(spark) // _RATING_WEIGHT
    return max(parallel_tasks, 1 + n_ratings // max(max_block_rows, _MIN_BLOCK_ROWS))


def split_hot_users(
    ratings: DataFrame, n_cores: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split `ratings` into users that fit in a task with `n_cores` cores and hot users (or None)."""
    hot_keys = HotKeys.of(ratings, ["user_id"], math.ceil(_RATING_WEIGHT / n_cores))
    if hot_keys.shard_counts is None:
        return ratings, None
    sharded = hot_keys.split(ratings)
    columns = ratings.columns
    return sharded.where(~hot_keys.is_split()).select(columns), sharded.where(
        hot_keys.is_split()
    ).select(columns)


@contextmanager
def laid_out(ratings: DataFrame, n_blocks: int) -> Iterator[list[BlockLayout]]:
    """Yield layouts for joining by user and by movie, which share one cache of user blocks.

    Hot users are sharded across blocks and flagged ``is_split``. Blocks lost to executor failure
    are recomputed.
    """
    hot_keys = HotKeys.of(ratings, ["user_id"])
    block = pmod(F.hash(*hot_keys.columns), n_blocks).alias("block")
    rows = hot_keys.split(ratings).select(*ratings.columns, block, hot_keys.is_split())
    rows = rows.repartitionById(n_blocks, "block")
    movie_blocks = rows.select("block", "movie_id").distinct().repartition("movie_id")
    routing_table = movie_blocks.groupBy("movie_id").agg(
        collect_list("block").alias("blocks")
    )

    def route_user_values(values: DataFrame) -> DataFrame:
        # Deduplicate, since several shards of a user may hash to the same block.
        return hot_keys.repeat(values).select(*values.columns, block).distinct()

    def route_movie_values(values: DataFrame) -> DataFrame:
        routed = values.join(routing_table, "movie_id")
        return routed.select(*values.columns, explode("blocks").alias("block"))

    try:
        # The planner only sees a cached table's partitioning once the cache is materialised.
        for df in (rows, routing_table):
            df.persist().count()
        yield [
            BlockLayout(
                "user_id",
                route_user_values,
                n_blocks,
                rows,
                hot_keys.shard_counts is not None,
            ),
            BlockLayout("movie_id", route_movie_values, n_blocks, rows),
        ]
    finally:
        for df in (routing_table, rows):
            df.unpersist()


@contextmanager
def in_blocks(ratings: DataFrame, n_blocks: int) -> Iterator[list[RatingBlocks]]:
    """Yield `RatingBlocks` by user and by movie. Blocks lost to executor failure are recomputed."""
    spark, ratings = ratings.sparkSession, ratings.select(*ID_COLUMNS, "rating")
    hot_key_jobs = (
        partial(HotKeys.of, ratings, [name], _RATING_WEIGHT) for name in ID_COLUMNS
    )
    hot_users, hot_movies = hot_keys_by_side = run_concurrently(spark, *hot_key_jobs)
    sharded = hot_movies.split(hot_users.split(ratings))
    rows = sharded.select(
        *_block_assignment_columns(hot_users, n_blocks),
        *_block_assignment_columns(hot_movies, n_blocks),
        "rating",
    )
    # Make the plan unique: identical plans share a cache, which another fit could unpersist.
    rows = rows.where(lit(uuid.uuid4().hex).isNotNull())
    own_columns = ["id", "block", "is_split"]
    other_columns = ["other_id", "other_block", "other_is_split"]
    list_aggs = [
        collect_list(name).alias(name) for name in ("rating", "other_id", "other_block")
    ]
    layouts = []
    try:
        rows.persist()
        for hot_keys, columns in zip(
            hot_keys_by_side,
            ([*own_columns, *other_columns], [*other_columns, *own_columns]),
        ):
            partitioned = rows.toDF(*columns, "rating").repartitionById(
                n_blocks, "block"
            )
            grouped = (
                partitioned.groupBy(*own_columns)
                .agg(*list_aggs)
                .sortWithinPartitions("block")
                .persist()
            )
            layouts.append(
                RatingBlocks(grouped, n_blocks, hot_keys.shard_counts is not None)
            )
        run_concurrently(spark, *(layout.rows.count for layout in layouts))
        yield layouts
    finally:
        for df in [*(layout.rows for layout in layouts), rows]:
            df.unpersist()


def _block_assignment_columns(hot_keys: HotKeys, n_blocks: int) -> list[Column | str]:
    return [
        *hot_keys.keys,
        pmod(F.hash(*hot_keys.columns), n_blocks),
        hot_keys.is_split(),
    ]
