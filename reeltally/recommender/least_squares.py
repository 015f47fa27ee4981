"""The ALS half-step: solve one side's vectors exactly while holding the other side's fixed.

Ratings stay in their blocks and only vectors are shuffled. A vector's normal equations are sums
over its ratings, so each shard of a hot id is aggregated separately and the partial sums merged.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    xxhash64,
)

from reeltally.functions.vectors import l2_normalize
from reeltally.operators.joins import HotKeys, join_lookup
from reeltally.recommender import ridge
from reeltally.recommender.layout import RatingBlocks, block_count
from reeltally.recommender.model import VECTOR_COLUMNS, AlsSettings, FactorModel
from reeltally.sources.scratch import Workspace, materialize

_SOLVED_SCHEMA = f"id bigint, {VECTOR_COLUMNS}, sums array<double>"


def init_block_vectors(blocks: RatingBlocks, settings: AlsSettings) -> DataFrame:
    """Initialise each block's other-side vectors as unit vectors determined only by id and seed."""
    hashes = [xxhash64(lit(settings.seed), lit(i), "id") for i in range(settings.rank)]
    vectors = blocks.needs().withColumn(
        "features", array(*hashes).cast("array<double>")
    )
    return vectors.withColumn("features", l2_normalize("features").cast("array<float>"))


def solve_blocks(
    blocks: RatingBlocks, fixed_vectors: DataFrame, reg: float, workspace: Workspace
) -> DataFrame:
    """Solve the vector for each ``id`` in `blocks`, and list the other-side ``blocks`` that need it.

    `fixed_vectors` holds the other side's vectors, one copy per ``block`` that needs them. Only
    these are shuffled. Each solution minimises the sum of squared errors plus ``reg * n_ratings``
    times its squared norm.
    """
    solve = partial(ridge.solve_block, reg=reg)
    solved = blocks.meet(fixed_vectors).applyInArrow(
        solve, f"{_SOLVED_SCHEMA}, blocks array<int>"
    )
    if not blocks.has_split_ids:
        return solved
    all_blocks = sequence(lit(0), lit(blocks.n_blocks - 1))
    merged = _merge_shards(workspace.store(solved), reg)
    return merged.withColumn("blocks", coalesce("blocks", all_blocks))


def replicate_to_blocks(solved: DataFrame) -> DataFrame:
    """Explode the output of `solve_blocks` into per-block fixed vectors for the next half-step."""
    return solved.select(explode("blocks").alias("block"), "id", "features")


def fold_in_users(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return a model for only the users in `ratings` unseen by `model`, reusing its movie vectors."""
    new_user_ratings = join_lookup(
        ratings, model.users.select("user_id"), ["user_id"], "left_anti"
    )
    rows = materialize(new_user_ratings.select("user_id", "movie_id", "rating"))
    hot_keys = HotKeys.of(rows, ["user_id"])
    joined = join_lookup(
        hot_keys.split(rows), model.movies, ["movie_id"], key_source=rows
    )
    n_blocks = block_count(rows.sparkSession, rows.count())
    by_user = joined.repartition(n_blocks, *hot_keys.columns).sortWithinPartitions(
        "user_id"
    )
    by_user = by_user.select(
        col("user_id").alias("id"), hot_keys.is_split(), "rating", "features"
    )
    reg = model.settings.reg
    solved = materialize(
        by_user.mapInArrow(partial(ridge.solve_ratings, reg=reg), _SOLVED_SCHEMA)
    )
    if hot_keys.shard_counts is not None:
        solved = _merge_shards(solved, reg)
    return replace(model, users=solved.withColumnRenamed("id", "user_id").drop("sums"))


def _merge_shards(solved: DataFrame, reg: float) -> DataFrame:
    """Replace each split id's shard rows with one row solved from their combined partial sums."""
    is_shard = size("sums") > 0
    shards = solved.where(is_shard).repartition("id").sortWithinPartitions("id")
    merged = shards.mapInArrow(partial(ridge.solve_shards, reg=reg), _SOLVED_SCHEMA)
    return solved.where(~is_shard).unionByName(merged, allowMissingColumns=True)
