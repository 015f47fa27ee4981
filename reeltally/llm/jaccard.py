"""Exact Jaccard self-join of documents on their word shingles, and near-duplicate removal.

Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
shingle size forms a single shingle. A text with no words matches nothing, not even another empty
text. Shingles are compared by their 64-bit hashes.

Exact duplicates are processed once (`shingle_table`). R-trees of count vectors prune most pairs
(`similarity_search`), and the remaining candidates are verified against their shingle sets. No step
introduces false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.documents import DOCUMENT_OVERHEAD_BYTES, row_key, with_row_key
from reeltally.llm.kernels.shingles import JoinSettings
from reeltally.llm.shingle_table import shingled
from reeltally.llm.similarity_search import (
    find_top_candidate_pairs,
    find_remaining_candidate_pairs,
    materialize_blocks,
)
from reeltally.operators.components import find_connected_components
from reeltally.operators.joins import HotKeys, join_lookup
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.sources.scratch import Workspace, materialize

DEFAULT_SETTINGS = JoinSettings()


def find_duplicate_clusters(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Pairs that are already connected are skipped, so a near-duplicate cluster takes roughly linear
    work. Each row is matched on its own text, even if its id is not unique. Rows with a null id can
    form edges, but never supply the component id.
    """
    with Workspace() as workspace, shingled(docs, settings, workspace) as (
        members,
        sets,
    ):
        return _format_clusters(
            _with_representatives(
                members, _compute_components(sets, settings, workspace), workspace
            )
        )


def similarity_join(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `find_duplicate_clusters` output with ``n_links`` and ``first_id`` added.

    ``n_links`` counts the other rows similar to this one, including exact duplicates. ``first_id``,
    the lowest id with the same text, identifies the row in `find_similar_pairs`. Like that
    function, this verifies every edge between distinct texts. Exact duplicates are counted without
    generating pairs.
    """
    with Workspace() as workspace, shingled(docs, settings, workspace) as (
        members,
        sets,
    ):
        edges = _materialize_edges(sets, settings, workspace).select("node", "partner")
        texts = _materialize_distinct_texts(members, sets, workspace)
        counts = texts.select(col("node").alias("partner"), "n_copies")
        neighbours = join_lookup(
            edges.union(edges.select("partner", "node")), counts, ["partner"]
        )
        neighbour_counts = neighbours.groupBy("node").agg(
            F.sum("n_copies").alias("n_others")
        )
        n_duplicates = when(col("size") > 0, col("n_copies") - 1).otherwise(0)
        n_links = n_duplicates + coalesce("n_others", lit(0))
        degrees = texts.join(neighbour_counts, "node", "left").withColumn(
            "n_links", n_links
        )
        labels = workspace.store(
            _with_component_labels(degrees, find_connected_components(edges))
        )
        return _format_clusters(
            _with_representatives(members, labels, workspace), "n_links", "first_id"
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all similar pairs of distinct texts, identifying each text by its lowest id.

    The columns are ``doc_id``, ``other_id`` (the higher id), ``n_common`` and ``n_union``. The pair
    count is quadratic in the cluster size, so prefer `find_duplicate_clusters` where possible.
    """
    with Workspace() as workspace, shingled(docs, settings, workspace) as (
        members,
        sets,
    ):
        pairs = edges = _materialize_edges(sets, settings, workspace)
        id_lookup = _materialize_distinct_texts(members, sets, workspace).select(
            "node", "first_id"
        )
        for side in ("node", "partner"):
            pairs = join_lookup(
                pairs, id_lookup.toDF(side, f"{side}_id"), [side], key_source=edges
            )
        ids = array_sort(array("node_id", "partner_id"))
        id_cols = (ids[0].alias("doc_id"), ids[1].alias("other_id"))
        return materialize(pairs.select(*id_cols, "n_common", "n_union"))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one row of `docs` per cluster (see `find_duplicate_clusters`), preserving all columns.

    The row with the lowest id is kept, with nulls ordered last. Rows with the same id and text
    count as one, and only those need a sort that carries the full text. All documents with no words
    are kept.
    """
    keyed, key = with_row_key(docs)
    with Workspace() as workspace, shingled(docs, settings, workspace) as (
        members,
        sets,
    ):
        clusters = _with_representatives(
            members, _compute_components(sets, settings, workspace), workspace
        )
        retained = clusters.where(
            (col("size") == 0) | (col("standing") == col("leader"))
        )
        key_counts = materialize(
            retained.groupBy(row_key(col("digest")).alias(key)).count()
        )
    deduped = keyed.join(
        key_counts.where(col("count") == 1).select(key), key, "left_semi"
    )
    duplicate_keys = key_counts.where(col("count") > 1).select(key)
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _format_clusters(clusters: DataFrame, *extra_cols: str) -> DataFrame:
    component_id = when(col("size") > 0, col("leader.doc_id")).otherwise(col("doc_id"))
    result = clusters.select("doc_id", "size", component_id, *extra_cols)
    return materialize(result.toDF("doc_id", "n_shingles", "component_id", *extra_cols))


def _with_representatives(
    members: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join `labels`, and add each row's sort key (``standing``) and cluster minimum (``leader``).

    To avoid skew, each cluster is salted into as many shards as there are shuffle partitions, so
    even one with a third of all rows loads tasks evenly. The final aggregation only receives one
    row per shard.
    """
    n_shards = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    shard = pmod(xxhash64(spark_partition_id(), "doc_id", "digest"), n_shards)
    labelled = join_lookup(members, labels.drop("node"), ["digest"])
    salted = workspace.store(labelled.withColumn("shard", shard))
    sort_key = struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "digest")
    ranked = salted.withColumn("standing", sort_key)
    shard_minima = ranked.groupBy("label", "shard").agg(
        F.min("standing").alias("first")
    )
    representatives = shard_minima.groupBy("label").agg(
        F.min("first").alias("leader"), collect_list("shard").alias("shards")
    )
    per_shard = representatives.select(
        "label", "leader", explode("shards").alias("shard")
    )
    return ranked.join(per_shard, ["label", "shard"])


def _compute_components(
    sets: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Assign each text its connected component as ``label``.

    The most likely pairs are verified first, then any that could still merge two components.
    """
    blocks = materialize_blocks(sets, settings, workspace)
    top_edges = _verify_candidates(
        find_top_candidate_pairs(sets, blocks, settings), sets, settings, workspace
    )
    roots = find_connected_components(top_edges.select("node", "partner"))
    labelled = workspace.supersede(
        blocks, _with_component_labels(blocks.select("block", "node", "reach"), roots)
    )
    remaining_edges = _verify_candidates(
        find_remaining_candidate_pairs(sets, labelled, settings, workspace),
        sets,
        settings,
        workspace,
    )
    roots = find_connected_components(
        roots.union(remaining_edges.select("node", "partner"))
    )
    return _with_component_labels(sets.select("node", "digest", "size"), roots)


def _materialize_edges(
    sets: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    blocks = materialize_blocks(sets, settings, workspace).withColumn(
        "label", col("node")
    )
    candidates = find_remaining_candidate_pairs(sets, blocks, settings, workspace)
    return workspace.store(_verify_candidates(candidates, sets, settings, workspace))


def _materialize_distinct_texts(
    members: DataFrame, sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Materialize each distinct text's row count (``n_copies``) and lowest id (``first_id``)."""
    text_stats = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
    )
    return workspace.store(
        sets.select("node", "digest", "size").join(text_stats, "digest")
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    The ``partner`` side may have hot keys, so it is joined first, while the rows are still narrow.
    """
    pairs = joined = workspace.store(candidates)
    eligible_sets = sets.where(col("n_shared") > 0).select("node", "size", "shared")
    for side in ("partner", "node"):
        lookup = eligible_sets.toDF(side, f"{side}_size", f"{side}_shared")
        joined = HotKeys.of(pairs, [side], DOCUMENT_OVERHEAD_BYTES).join(
            joined, lookup, "inner"
        )
    n_common = size(array_intersect("node_shared", "partner_shared")).cast("bigint")
    n_union = col("node_size") + col("partner_size") - col("n_common")
    scored = joined.withColumn("n_common", n_common).withColumn("n_union", n_union)
    edges = scored.where(100 * col("n_common") >= settings.min_percent * col("n_union"))
    return edges.select("node", "partner", "n_common", "n_union")
