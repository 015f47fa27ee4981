"""Generate candidate pairs for the Jaccard join using distributed R-trees of count vectors.

A single tree over the corpus would not fit in one task, so texts are first blocked on each shingle
in their prefix. This guarantees that every near-duplicate pair shares a block. Blocks are split
into cells of bounded size, and each task searches its cells with a `CountTree`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from reeltally.llm.kernels.arrays import Ragged, run_starts
from reeltally.llm.kernels.count_tree import N_GROUPS, CountTree, Points
from reeltally.llm.kernels.shingles import JoinSettings
from reeltally.operators.joins import join_lookup
from reeltally.operators.ranking import top_k_per_group
from reeltally.sources.scratch import Workspace

_PAIRS_SCHEMA = "node bigint, partner bigint, promise double"


def materialize_blocks(
    sets: DataFrame, settings: JoinSettings, space: Workspace
) -> DataFrame:
    """Materialize block membership, with one row per ``block`` and ``node``.

    ``reach`` counts the node's shared shingles from the blocking shingle onward. Rows also include
    the block's ``n_members`` and its most representative text, the ``pivot``. Blocks with identical
    members are deduplicated, keeping the earliest because it has the highest reach for all members.
    """
    prefixes = sets.select(
        "node",
        "size",
        "typicality",
        "n_shared",
        posexplode("prefix").alias("place", "block"),
    ).withColumn("reach", col("n_shared") - col("place"))
    block_stats = prefixes.groupBy("block").agg(
        count("*").alias("n_members"),
        bit_xor(xxhash64("node")).alias("roster"),
        F.min("node").alias("lowest"),
        F.min("size").alias("smallest"),
        F.sum("reach").alias("total_reach"),
        max_by("node", "typicality").alias("pivot"),
    )
    blocks = space.store(
        block_stats.where(col("n_members") > 1)
        .groupBy("roster", "lowest", "n_members", "smallest")
        .agg(
            max_by("block", "total_reach").alias("block"), F.max("pivot").alias("pivot")
        )
        .drop("roster", "lowest")
    )
    members = join_lookup(
        prefixes.select("block", "node", "size", "reach"), blocks, ["block"]
    )
    percent = settings.min_percent
    can_match = col("reach") * (100 + percent) >= percent * (
        col("size") + col("smallest")
    )
    return space.store(members.where(can_match).drop("size", "smallest"))


def find_top_candidate_pairs(
    sets: DataFrame, blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the top two ``partner`` candidates with higher typicality for each ``node``.

    This runs in linear time and connects most of a near-duplicate cluster, regardless of its size.
    Each block is split into small cells, and its pivot is replicated to all of them.
    """
    n_cells = ceil(col("n_members") / settings.scout_size)
    salted = blocks.withColumn("cell", xxhash64("block", _node_salt(n_cells)))
    pivots = (
        salted.where(n_cells > 1)
        .groupBy("cell", col("pivot").alias("node"))
        .max("reach")
    )
    cells = _with_point_features(
        salted.select("cell", "node", "reach").union(pivots), sets
    )
    roles = {"is_probe": lit(True), "is_indexed": lit(True)}
    cells = cells.withColumns({"label": col("node"), "turn": col("typicality")} | roles)
    pairs = _search_cells(
        cells, partial(_find_best_partners, min_percent=settings.min_percent)
    ).distinct()
    return top_k_per_group(pairs, ["node"], 2, [desc("promise"), "partner"]).select(
        "node", "partner"
    )


def find_remaining_candidate_pairs(
    sets: DataFrame, blocks: DataFrame, settings: JoinSettings, space: Workspace
) -> DataFrame:
    """Return all candidate (``node``, ``partner``) pairs whose ``label`` in `blocks` differs.

    Members with a block's most common label need not be compared with each other, so only the rest
    are indexed. The probe and indexed sides are both salted, forming a grid with one cell per pair
    of salt values.
    """
    label_counts = blocks.groupBy("block", "label").agg(count("*").alias("n"))
    grids = label_counts.groupBy("block").agg(
        max_by("label", "n").alias("commonest"),
        ceil(F.sum("n") / settings.cell_size).alias("n_rows"),
        ceil((F.sum("n") - F.max("n")) / settings.cell_size).alias("n_columns"),
    )
    members = join_lookup(
        blocks, space.store(grids.where(col("n_columns") > 0)), ["block"]
    )

    is_minority = col("label") != col("commonest")
    row = _node_salt(col("n_rows"))
    column = _node_salt(col("n_columns"))
    # Replicate each member across its grid row, and minority-label members down their column too.
    n_replicas = col("n_columns") + when(is_minority, col("n_rows")).otherwise(0)
    replicas = _with_point_features(members, sets).select(
        "*", explode(sequence(lit(0), n_replicas - 1)).alias("visit")
    )
    is_probe = col("visit") < col("n_columns")
    probe_cell = xxhash64("block", row, "visit")
    indexed_cell = xxhash64("block", col("visit") - col("n_columns"), column)
    cells = replicas.withColumns(
        {
            "cell": when(is_probe, probe_cell).otherwise(indexed_cell),
            "turn": when(is_minority, col("node")).otherwise(-1),
            "is_probe": is_probe,
            "is_indexed": ~is_probe,
        }
    )
    pairs = _search_cells(
        cells, partial(_find_all_partners, min_percent=settings.min_percent)
    )
    canonical_pair = (greatest("node", "partner"), least("node", "partner"))
    return pairs.select(*canonical_pair).toDF("node", "partner").distinct()


def _node_salt(n_salts: Column) -> Column:
    return pmod(xxhash64("block", "node"), n_salts)


def _with_point_features(members: DataFrame, sets: DataFrame) -> DataFrame:
    candidates = sets.where(col("n_shared") > 0)
    return members.join(
        candidates.select("node", "size", "typicality", "counts", "excess"), "node"
    )


def _search_cells(cells: DataFrame, search_fn: partial) -> DataFrame:
    points = cells.select("node", "is_probe", "is_indexed", *Points._fields)
    return (
        points.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search_fn, _PAIRS_SCHEMA)
    )


def _find_all_partners(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for cells in _rebatch_by_cell(batches):
        yield from _generate_candidates(cells, min_percent)


def _find_best_partners(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for pairs in _find_all_partners(batches, min_percent):
        ranked = pairs.sort_by([("node", "ascending"), ("promise", "descending")])
        yield ranked.take(run_starts(ranked["node"].to_numpy()))


def _generate_candidates(cells: pa.Table, min_percent: int) -> Iterator[pa.RecordBatch]:
    arrays = {
        name: cells[name].to_numpy() for name in cells.column_names if name != "counts"
    }
    arrays["counts"] = Ragged.of_bytes(cells["counts"]).values.reshape(-1, N_GROUPS)
    points = Points(*(arrays[name] for name in Points._fields))
    nodes = arrays["node"]
    tree = CountTree(points, np.flatnonzero(arrays["is_indexed"]))
    for probes, partners, bounds in tree.search(
        np.flatnonzero(arrays["is_probe"]), min_percent
    ):
        if len(probes):
            jaccard_bounds = bounds / (
                points.size[probes] + points.size[partners] - bounds
            )
            pair_columns = {"node": nodes[probes], "partner": nodes[partners]}
            yield pa.record_batch(pair_columns | {"promise": jaccard_bounds})


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no cell spans two tables. The input must be sorted by ``cell``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        last_start = int(np.searchsorted(cells, cells[-1]))
        if last_start or (buffer and buffer[-1]["cell"][0].as_py() != cells[0]):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
