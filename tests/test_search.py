"""Tests that pruned top-k search matches brute-force scoring of all pairs, including ties."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.recommender import kernels, search
from reeltally.recommender.kernels import (
    find_top_k_matches,
    cone_upper_bounds,
    fit_centroids,
    find_nearest_centroids,
)
from reeltally.recommender.model import DEFAULT_SETTINGS, FactorModel
from reeltally.recommender.search import find_nearest_neighbours, find_top_matches
from reeltally.recommender.serving import select_candidate_movies
from reeltally.session import session_settings
from reeltally.settings import SEARCH_BLOCK_SIZE
from tests.support import get_executed_plan, create_df, measure_shuffle_bytes

VECTOR_SCHEMA = "id bigint, features array<float>"


def brute_force_top_k(
    queries: dict, items: dict, k: int, excluded_pairs=frozenset()
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = [
            item_id for item_id in items if (query_id, item_id) not in excluded_pairs
        ]
        ranked = sorted(
            (-float(np.dot(query, items[item_id])), item_id)
            for item_id in candidate_ids
        )
        rows += [
            (query_id, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:k], start=1)
        ]
    return rows


def generate_integer_vectors(rng: np.random.Generator, ids, spread: int) -> dict:
    """Generate vectors of small random integers, so scores are exact and ties are common."""
    return {
        int(i): rng.integers(-spread, spread + 1, 3).astype(float).tolist() for i in ids
    }


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_items=st.sampled_from([1, 7, 30, 511, 1_300]),
    k=st.sampled_from([1, 10, 200]),
    spread=st.sampled_from([0, 1, 3, 200]),
    barred_share=st.sampled_from([0, 0.3, 0.99, 1]),
)
def test_single_block_search_matches_brute_force(
    seed, n_items, k, spread, barred_share
):
    rng = np.random.default_rng(seed)
    queries = generate_integer_vectors(rng, range(6), 3)
    items = generate_integer_vectors(rng, rng.permutation(n_items) - 5, spread)
    excluded_pairs = {
        (q, i) for q in queries for i in [*items, 10**12] if rng.random() < barred_share
    }
    query_batch = pa.record_batch(
        {
            "query_id": list(queries),
            "features": list(queries.values()),
            "floor": pa.nulls(len(queries), pa.float64()),
            "barred": pa.array(
                [
                    [i for q, i in excluded_pairs if q == query] or None
                    for query in queries
                ],
                pa.list_(pa.int64()),
            ),
        }
    )
    block = pa.table({"item_id": list(items), "features": list(items.values())})
    batches = find_top_k_matches(
        [query_batch.slice(0, 2), query_batch.slice(2)], block, k, "float32"
    )
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert actual == brute_force_top_k(queries, items, k, excluded_pairs)


@pytest.mark.parametrize("k", [3, 25])
def test_distributed_search_matches_brute_force(spark, either_scale, k):
    rng = np.random.default_rng(k)
    queries = generate_integer_vectors(rng, range(70), 4) | {-(2**63): [0.0] * 3}
    items = generate_integer_vectors(rng, range(100), 4) | dict.fromkeys(
        range(200, 250), [1.0, 2.0, 0.0]
    )
    items[2**63 - 1] = [0.0] * 3
    excluded_pairs = (
        [(0, i) for i in items]
        + [(1, i) for i in range(2, 250)] * 2
        + [(2, 3), (999, 1)]
    )
    matches_df = find_top_matches(
        create_df(spark, VECTOR_SCHEMA, queries.items()),
        create_df(spark, VECTOR_SCHEMA, items.items()),
        k,
        create_df(spark, "query bigint, item bigint", excluded_pairs),
    )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_top_k(
        queries, items, k, set(excluded_pairs)
    )
    plan = get_executed_plan(matches_df)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_only_queries_unresolved_by_head_block_are_routed_to_cones(spark):
    items = {n: [50.0 - n, 0.0] for n in range(4)} | {
        n: [0.0, float(n)] for n in range(4, 9)
    }
    queries = {n: [5.0 + n, 1.0] for n in range(30)} | {99: [0.0, 1.0]}
    route_patch = patch.object(search, "_route", wraps=search._route)
    with session_settings(spark, {SEARCH_BLOCK_SIZE: "4"}), route_patch as route_spy:
        matches_df = find_top_matches(
            *(
                create_df(spark, VECTOR_SCHEMA, side.items())
                for side in (queries, items)
            ),
            2,
        )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_top_k(
        queries, items, 2
    )
    assert [row.query_id for row in route_spy.call_args.args[0].collect()] == [99]


def test_unresolved_queries_get_vectors_without_joining_all_queries(spark):
    items = {n: [50.0 - n, 0.0] for n in range(4)} | {
        n: [0.0, float(n)] for n in range(4, 9)
    }
    queries = {1: [5.0, 1.0], 99: [0.0, 1.0]}
    route_patch = patch.object(search, "_route", wraps=search._route)
    with session_settings(spark, {SEARCH_BLOCK_SIZE: "4"}), route_patch as route_spy:
        find_top_matches(
            *(
                create_df(spark, VECTOR_SCHEMA, side.items())
                for side in (queries, items)
            ),
            2,
        )
    routed_df = route_spy.call_args.args[0]
    assert routed_df.collect() == [(99, [0.0, 1.0], 0.0)]
    assert "Join" not in get_executed_plan(routed_df)


def test_neighbour_search_handles_empty_blocks(spark):
    vectors = generate_integer_vectors(np.random.default_rng(0), range(20), 1)
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    with session_settings(spark, {SEARCH_BLOCK_SIZE: "1"}):
        actual = find_top_matches(vectors_df, vectors_df, k=2, skip_self=True).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        vectors, vectors, 2, set(zip(vectors, vectors))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_axes=st.sampled_from([1, 2, 9, 60]),
    spread=st.sampled_from([0, 1, 50]),
    noise=st.sampled_from([0, 1e-12, 1e-7, 1]),
)
def test_item_scores_never_exceed_cone_upper_bound(seed, n_axes, spread, noise):
    rng = np.random.default_rng(seed)
    items = rng.integers(-spread, spread + 1, (60, 3)) + rng.normal(0, noise, (60, 3))
    centroids = fit_centroids(items, n_axes)
    norms = np.linalg.norm(items, axis=1)
    assignments, angles = find_nearest_centroids(items, centroids)
    cone_ids, cone_indices = np.unique(assignments, return_inverse=True)
    cones = [
        {
            "axis": centroids[cone_id],
            "spread": angles[assignments == cone_id].max(),
            "shortest": norms[assignments == cone_id].min(),
            "longest": norms[assignments == cone_id].max(),
        }
        for cone_id in cone_ids
    ]
    assert (
        items @ items.T
        <= cone_upper_bounds(items, pa.Table.from_pylist(cones))[:, cone_indices]
    ).all()


def test_nearest_neighbours_match_brute_force_with_duplicates_ties_and_zero_vector(
    spark,
):
    vectors = generate_integer_vectors(np.random.default_rng(1), range(150), 3)
    vectors |= dict.fromkeys(range(200, 275), [1.0, 2.0, 0.0]) | {-7: [0.0] * 3}
    with session_settings(spark, {SEARCH_BLOCK_SIZE: "16"}):
        actual = find_nearest_neighbours(
            create_df(spark, VECTOR_SCHEMA, vectors.items()), k=3
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        vectors, vectors, 3, set(zip(vectors, vectors))
    )


def test_fraction_of_pairs_scored_decreases_as_catalog_grows(spark):
    scored_fractions = []
    for n_items in (600, 4_800):
        vectors = np.random.default_rng(0).normal(size=(n_items, 6))
        vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            np.float32
        )
        search_patch = patch.object(search, "_search_cones", wraps=search._search_cones)
        with session_settings(
            spark, {SEARCH_BLOCK_SIZE: "512"}
        ), search_patch as search_spy:
            neighbours_df = find_nearest_neighbours(
                create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), k=5
            )
            scores = (
                neighbours_df.orderBy("query_id", "rank_no")
                .toArrow()["score"]
                .to_numpy()
            )
        cosines = vectors @ vectors.T - 3 * np.eye(n_items, dtype=np.float32)
        np.testing.assert_allclose(
            scores, np.sort(cosines)[:, :-6:-1].ravel(), atol=1e-6
        )
        join_inputs = [call.args[1:] for call in search_spy.call_args_list]
        n_scored = sum(
            probes_df.join(items_df, "cone").count()
            for probes_df, items_df in join_inputs
        )
        scored_fractions.append(n_scored / n_items**2)
    assert scored_fractions[1] < scored_fractions[0] / 2


def test_candidate_set_grows_until_it_covers_unsampled_users(spark):
    rng = np.random.default_rng(0)
    users = rng.normal(1, 0.5, (6_000, 6))
    movies = rng.normal(0, 1, (2_000, 6))
    model = FactorModel(
        create_df(spark, VECTOR_SCHEMA, enumerate(users.tolist())).toDF(
            "user_id", "features"
        ),
        create_df(spark, VECTOR_SCHEMA, enumerate(movies.tolist())).toDF(
            "movie_id", "features"
        ),
        DEFAULT_SETTINGS,
    )
    candidate_ids = (
        select_candidate_movies(model, k=10, recall=0.99, panel_size=5)
        .toPandas()
        .movie_id
    )
    exact_top_k = np.argsort(users @ movies.T)[:, -10:]
    assert np.isin(exact_top_k, candidate_ids).mean() > 0.98
    assert len(candidate_ids) < len(np.unique(exact_top_k))


def test_routing_peak_memory_is_below_one_double_per_query_cone_pair():
    rng = np.random.default_rng(0)
    n_cones = search.MAX_CONES
    axes = rng.normal(size=(n_cones, 12))
    vectors = rng.normal(size=(kernels.TILE_SIZE, 12))
    axes = axes / np.linalg.norm(axes, axis=1, keepdims=True)
    ones = np.ones(n_cones)
    cones = pa.table(
        {"axis": list(axes), "spread": ones / 9, "shortest": ones, "longest": ones}
    )
    queries = pa.record_batch(
        {"features": list(vectors), "floor": np.full(len(vectors), 3.0)}
    )
    tracemalloc.start()
    try:
        candidates = kernels.find_candidate_cones(queries, cones)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        candidates, np.nonzero(cone_upper_bounds(vectors, cones) >= 3)
    )
    assert candidates[0].size and peak_bytes < 4 * len(vectors) * n_cones


def test_vectors_are_not_shuffled_once_per_probed_cone(spark):
    vectors = np.random.default_rng(0).normal(size=(2_100, 48))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    options = {SEARCH_BLOCK_SIZE: "2048", "spark.sql.shuffle.partitions": "64"}
    search_patch = patch.object(search, "_search_cones", wraps=search._search_cones)
    with session_settings(spark, options), search_patch as search_spy:
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: find_nearest_neighbours(vectors_df, k=3).collect()
        )
    assert (
        0 < shuffle_bytes < search_spy.call_args.args[1].count() * vectors[0].nbytes / 2
    )
