"""Exact top-k maximum inner product search, without a cross join of queries and items.

1. The head, a bounded block of the largest-norm item vectors, is broadcast. Each query scans it in
   descending norm order and stops once no remaining vector can beat its k-th score (Teflioudi et
   al., "LEMP", SIGMOD 2015). Queries that stop early are complete. If the catalog fits in the
   head, the whole search completes here with no shuffle.
2. The remaining items are clustered into cones by direction. A query probes only the cones that
   could still beat its k-th score (Ram and Gray, KDD 2012). Neighbouring cones form a region, and
   a query is sent once per region rather than once per cone. A region's queries and items are
   sharded into blocks, so no task holds more than one block of each, regardless of skew.

Unit vectors can't be pruned by norm, so `find_nearest_neighbours` has no head. It searches each
vector's own cone first instead, which gives a k-th score that rises as the catalog gets denser.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from reeltally.functions.vectors import l2_norm
from reeltally.operators.joins import join_lookup
from reeltally.operators.ranking import top_k_per_group
from reeltally.recommender import kernels
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.settings import search_block_size
from reeltally.sources.scratch import materialize

# Bounds the cone summaries sent to every task. Beyond this limit, more items make larger cones.
MAX_CONES = 4_096

_CONES_PER_BLOCK = 32

# Regions vary in size. Targeting half a block on average lets most fit in a single block.
_REGIONS_PER_BLOCK = 2

# Sample size per cone for fitting axes. Axes only affect partitioning, never the results.
_SAMPLE_PER_CONE = 16

# Target number of candidates in a vector's own cone per requested neighbour.
_HOME_ITEMS_PER_MATCH = 8

_BLOCK_KEYS = ["region", "item_shard"]
_PROBES_SCHEMA = "trips array<struct<region: bigint, cones: array<smallint>>>"


@dataclass(frozen=True)
class _SearchConfig:
    k: int
    score_type: str
    block_size: int
    barred: DataFrame | None
    skip_self: bool

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    @property
    def schema(self) -> str:
        return f"query_id bigint, rank_no int, item_id bigint, score {self.score_type}"

    @property
    def score_dtype(self) -> str:
        return {"float": "float32", "double": "float64"}[self.score_type]


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    score_type: str = "float",
    skip_self: bool = False,
) -> DataFrame:
    """Return each query's top `k`: ``query_id``, 1-based ``rank_no``, ``item_id`` and ``score``.

    `queries` and `items` have two columns, a unique id and a vector. `barred` holds the pairs of
    query and item id to exclude, and `skip_self` excludes a query's own id. Scores are compared
    as `score_type`, 'float' or 'double', and ties go to the lower item id.
    """
    if barred is not None:
        barred = barred.toDF("query_id", "item_id")
    search = _SearchConfig(
        k, score_type, search_block_size(items.sparkSession), barred, skip_self
    )
    queries = queries.toDF("query_id", "features")
    items = items.toDF("item_id", "features").withColumn("length", l2_norm("features"))

    top_by_norm = (
        items.orderBy(desc("length"), "item_id").limit(search.block_size + 1).toArrow()
    )
    if top_by_norm.num_rows <= search.block_size:
        return _search_head(search, queries, top_by_norm)

    head = top_by_norm.slice(0, search.block_size)
    cutoff_norm = head["length"][-1].as_py()
    cutoff_id = head["item_id"][-1].as_py()
    in_head = (col("length") > cutoff_norm) | (
        (col("length") == cutoff_norm) & (col("item_id") <= cutoff_id)
    )
    head_matches = materialize(_search_head(search, queries, head, cutoff_norm))
    final_matches = head_matches.where(~col("is_open")).drop("is_open", "features")
    partial_matches = materialize(head_matches.where("is_open").drop("is_open"))
    if partial_matches.isEmpty():
        return final_matches

    pending_queries = partial_matches.where("rank_no = 0").selectExpr(
        "query_id", "features", "score AS floor"
    )
    partial_matches = partial_matches.drop("features")
    clustered_items, cones = _cluster_into_cones(search, items.where(~in_head))
    probes = _route(pending_queries, cones)
    if barred is not None:
        search = replace(
            search, barred=barred.join(pending_queries, "query_id", "left_semi")
        )
    candidates = _search_cones(search, probes, clustered_items)
    return final_matches.union(
        _top_k_per_query(partial_matches.where(col("rank_no") > 0).union(candidates), k)
    )


def find_nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return each vector's `find_top_matches` among the others, for vectors of similar norm."""
    search = _SearchConfig(
        k, "float", search_block_size(vectors.sparkSession), None, skip_self=True
    )
    items = vectors.toDF("item_id", "features").withColumn(
        "length", l2_norm("features")
    )
    if items.count() <= search.block_size:
        return find_top_matches(vectors, vectors, k, skip_self=True)

    clustered_items, cones = _cluster_into_cones(
        search, items, _HOME_ITEMS_PER_MATCH * k
    )
    queries = clustered_items.select("item_id", "features", "cone", "region")
    queries = queries.toDF("query_id", "features", "home", "region")
    own_cone_probes = queries.withColumns(
        {"cone": col("home"), "cones": array("home"), "floor": lit(None).cast("double")}
    )
    partial_matches = materialize(
        _top_k_per_query(_search_cones(search, own_cone_probes, clustered_items), k)
    )
    probes = _route(
        _with_score_thresholds(queries.drop("region"), partial_matches, k), cones
    )
    candidates = _search_cones(search, probes, clustered_items)
    return _top_k_per_query(partial_matches.union(candidates), k)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], k, [desc("score"), "item_id"])


def _with_score_thresholds(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the score a candidate must reach, or null if a query has under `k` matches."""
    thresholds = matches.where(col("rank_no") == k).select(
        "query_id", col("score").alias("floor")
    )
    return queries.join(thresholds, "query_id", "left")


def _search_head(
    search: _SearchConfig,
    queries: DataFrame,
    head: pa.Table,
    cutoff_norm: float | None = None,
) -> DataFrame:
    """Run `kernels.find_top_k_matches` for all `queries` against the broadcast `head`."""
    spark = queries.sparkSession
    k = search.k
    score_dtype = search.score_dtype
    broadcast_head = spark.sparkContext.broadcast(head)
    head_ids = broadcast(spark.createDataFrame(head.select(["item_id"])))
    exclusions = (
        None if search.barred is None else search.barred.join(head_ids, "item_id")
    )
    queries = queries.withColumn("floor", lit(None).cast("double"))
    state_schema = f"is_open boolean, features {queries.schema['features'].dataType.simpleString()}"
    return _with_excluded_items(search, queries, exclusions, []).mapInArrow(
        lambda batches: kernels.find_top_k_matches(
            batches, broadcast_head.value, k, score_dtype, cutoff_norm
        ),
        search.schema if cutoff_norm is None else f"{search.schema}, {state_schema}",
    )


def _search_cones(
    search: _SearchConfig, visits: DataFrame, placed: DataFrame
) -> DataFrame:
    """Find each query's top matches per block in the cones that it probes.

    Each `visits` row lists all the query's ``cones`` in its ``region``, so only the first cone's
    row is shuffled.
    """
    region_probes = visits.where(col("cone") == col("cones")[0])
    shard_counts = materialize(
        _blocks_per_region(placed, search, "n_item_shards").join(
            _blocks_per_region(region_probes, search, "n_query_shards"), "region"
        )
    )
    item_blocks = placed.join(broadcast(shard_counts), "region").withColumn(
        "item_shard", _hash_shard("item")
    )
    replicated_queries = (
        region_probes.join(broadcast(shard_counts), "region")
        .withColumn("query_shard", _hash_shard("query"))
        .withColumn("item_shard", _explode_shards("item"))
    )
    cogroup_keys = [*_BLOCK_KEYS, "query_shard"]
    block_lookup = item_blocks.select("item_id", *_BLOCK_KEYS)
    exclusions = (
        None
        if search.barred is None
        else join_lookup(search.barred, block_lookup, ["item_id"])
    )
    replicated_queries = _with_excluded_items(
        search, replicated_queries, exclusions, _BLOCK_KEYS
    )
    replicated_queries = replicated_queries.select(
        *cogroup_keys, "query_id", "features", "floor", "barred", "cones"
    )
    replicated_items = item_blocks.withColumn("query_shard", _explode_shards("query"))
    replicated_items = replicated_items.select(
        *cogroup_keys, "item_id", "features", "cone"
    )
    k, score_dtype = search.k, search.score_dtype

    def search_block(block_queries: pa.Table, block_items: pa.Table) -> pa.Table:
        return kernels.find_top_k_in_cones(block_queries, block_items, k, score_dtype)

    # Cogroups are CPU-heavy for their size, so stop AQE from coalescing their partitions.
    (n_cogroups,) = shard_counts.agg(
        F.sum(col("n_item_shards") * col("n_query_shards"))
    ).first()
    n_tasks = min(
        2 * (n_cogroups or 1),
        int(shard_counts.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    replicated_queries, replicated_items = (
        df.repartition(n_tasks, *cogroup_keys)
        for df in (replicated_queries, replicated_items)
    )
    cogrouped = replicated_queries.groupBy(*cogroup_keys).cogroup(
        replicated_items.groupBy(*cogroup_keys)
    )
    return cogrouped.applyInArrow(search_block, search.schema)


def _cluster_into_cones(
    search: _SearchConfig, items: DataFrame, min_cone_size: int = 0
) -> tuple[DataFrame, pa.Table]:
    """Assign each item to the ``cone`` of the nearest axis, and summarise the cones by ``region``.

    The axes are fitted to a hash-based sample of items, so dense regions get narrow cones.
    """
    n_items = items.count()
    cone_size = max(search.block_size / _CONES_PER_BLOCK, min_cone_size)
    n_cones = min(MAX_CONES, 1 + int(n_items / cone_size))
    sample = items.orderBy(xxhash64("item_id")).limit(n_cones * _SAMPLE_PER_CONE)
    axes = kernels.fit_centroids(
        kernels.to_matrix(sample.toArrow()["features"]), n_cones
    )
    region_centroids = kernels.fit_centroids(
        axes, 1 + _REGIONS_PER_BLOCK * n_items // search.block_size
    )
    regions, _ = kernels.find_nearest_centroids(axes, region_centroids)

    def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.tiles(batches):
            nearest, angles = kernels.find_nearest_centroids(
                kernels.to_matrix(batch["features"]), axes
            )
            with_cone = batch.append_column("cone", pa.array(nearest, pa.int16()))
            with_region = with_cone.append_column("region", pa.array(regions[nearest]))
            yield with_region.append_column("angle", pa.array(angles))

    schema = f"{items.schema.toDDL()}, cone smallint, region bigint, angle double"
    clustered_items = materialize(items.mapInArrow(assign_cones, schema))
    cones = clustered_items.groupBy("region", "cone").agg(
        F.max("angle").alias("spread"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    summaries = cones.limit(MAX_CONES).toArrow().sort_by("region")
    return clustered_items, summaries.append_column(
        "axis", pa.array(list(axes)).take(summaries["cone"])
    )


def _route(queries: DataFrame, cones: pa.Table) -> DataFrame:
    """Return one row per query and ``cone`` in which an item could reach the query's ``floor``.

    Each row has the cone's ``region`` and all the query's candidate ``cones`` in that region.
    The query's own ``home`` cone, if any, is excluded.
    """
    cone_ids = np.asarray(cones["cone"])
    regions = np.asarray(cones["region"])

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kernels.tiles(batches):
            rows, cone_indices = kernels.find_candidate_cones(batch, cones)
            if "home" in batch.column_names:
                is_other_cone = (
                    cone_ids[cone_indices] != np.asarray(batch["home"])[rows]
                )
                rows = rows[is_other_cone]
                cone_indices = cone_indices[is_other_cone]
            starts = np.flatnonzero(
                np.diff(rows * MAX_CONES + regions[cone_indices], prepend=-1)
            )
            cone_lists = pa.ListArray.from_arrays(
                np.append(starts, len(rows)), cone_ids[cone_indices]
            )
            region_probes = pa.record_batch(
                {"region": regions[cone_indices[starts]], "cones": cone_lists}
            )
            offsets = np.searchsorted(rows[starts], np.arange(batch.num_rows + 1))
            probes_by_query = pa.ListArray.from_arrays(
                offsets, region_probes.to_struct_array()
            )
            yield batch.append_column("trips", probes_by_query)

    routed = queries.mapInArrow(
        add_probes, f"{queries.schema.toDDL()}, {_PROBES_SCHEMA}"
    )
    region_probes = materialize(routed.where(size("trips") > 0)).select(
        "*", inline("trips")
    )
    return region_probes.drop("trips").withColumn("cone", explode("cones"))


def _with_excluded_items(
    search: _SearchConfig,
    queries: DataFrame,
    exclusions: DataFrame | None,
    block_keys: list[str],
) -> DataFrame:
    """Add each query's excluded items as ``barred``, collected per block to bound the list size."""
    self_exclusion = (
        array("query_id") if search.skip_self else array().cast("array<bigint>")
    )
    if exclusions is None:
        return queries.withColumn("barred", self_exclusion)
    exclusion_lists = exclusions.groupBy("query_id", *block_keys).agg(
        collect_set("item_id").alias("barred")
    )
    joined = queries.join(exclusion_lists, ["query_id", *block_keys], "left")
    return joined.withColumn(
        "barred", coalesce(concat("barred", self_exclusion), self_exclusion)
    )


def _blocks_per_region(df: DataFrame, search: _SearchConfig, name: str) -> DataFrame:
    return df.groupBy("region").agg(ceil(count("*") / search.block_size).alias(name))


def _hash_shard(side: str) -> Column:
    return pmod(xxhash64(f"{side}_id"), col(f"n_{side}_shards"))


def _explode_shards(side: str) -> Column:
    return explode(sequence(lit(0), col(f"n_{side}_shards") - 1))
