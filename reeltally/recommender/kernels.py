"""Executor-side kernels for `reeltally.recommender.search` that run on bounded-size batches."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of query rows, and approximate number of items, scored at a time.
TILE_SIZE = 1_024
_ITEMS_PER_STEP = 512

# Number of (vector, cone) pairs compared at a time. Each needs several temporary doubles.
_CONE_PAIRS = 65_536

_LANES_PER_MATCH = 3
_KMEANS_ITERATIONS = 6

# Relative tolerance applied to bounds so that floating-point error never prunes a match.
_SCORE_TOLERANCE = 1e-6


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def tiles(
    batches: Iterator[pa.RecordBatch], n_cones: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice `batches` into non-empty tiles of up to `TILE_SIZE` rows, fewer for large `n_cones`."""
    tile_rows = max(1, min(TILE_SIZE, _CONE_PAIRS // n_cones))
    for batch in batches:
        for start in range(0, batch.num_rows, tile_rows):
            yield batch.slice(start, tile_rows)


def find_top_k_matches(
    queries: Iterator[pa.RecordBatch],
    items: pa.Table,
    k: int,
    score_dtype: str,
    max_remaining_norm: float | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` items by dot product, breaking ties by lowest ``item_id``.

    Items in a query's ``barred`` list, or scoring below its ``floor``, are excluded.

    Pass `max_remaining_norm`, an upper bound on the norms of the remaining items, when `items` is
    only a subset. If a remaining item could enter a query's top k, that query's rows are flagged
    ``is_open`` and an extra row of rank 0 holds its score threshold and ``features``.
    """
    if items.num_rows == 0:
        return
    item_vectors = to_matrix(items["features"])
    norm_order = np.argsort(-np.linalg.norm(item_vectors, axis=1))
    item_ids = np.asarray(items["item_id"])[norm_order]
    item_vectors = item_vectors[norm_order]
    id_order = np.argsort(item_ids)
    for batch in tiles(queries):
        top_k = _Leaders(np.asarray(batch["floor"], np.float64), k, score_dtype)
        query_vectors = to_matrix(batch["features"])
        _scan_items(
            query_vectors,
            _excluded_indices(batch["barred"], item_ids, id_order),
            item_ids,
            item_vectors,
            top_k,
        )
        matches = top_k.settle()
        schema = match_schema(score_dtype)
        if max_remaining_norm is not None:
            matches = _with_score_thresholds(
                matches, _unit_score_bounds(query_vectors) * max_remaining_norm, k
            )
            features = batch["features"].take(pa.array(matches[0], mask=matches[1] > 0))
            matches = *matches, features
            schema = pa.schema(
                [*schema, ("is_open", pa.bool_()), ("features", features.type)]
            )
        rows, *columns = matches
        yield pa.record_batch([np.asarray(batch["query_id"])[rows], *columns], schema)


def find_top_k_in_cones(
    queries: pa.Table, items: pa.Table, k: int, score_dtype: str
) -> pa.Table:
    """Run `find_top_k_matches` for each query on the `items` whose ``cone`` is in its ``cones``."""
    schema = match_schema(score_dtype)
    candidates = []
    n_added = 0
    if queries.num_rows == 0:
        return schema.empty_table()
    queries = queries.combine_chunks()
    items = items.combine_chunks()
    query_data = queries.drop_columns("cones")
    item_rows_by_cone = dict(group_indices(np.asarray(items["cone"])))
    query_rows = np.asarray(pc.list_parent_indices(queries["cones"]))
    for cone, indices in group_indices(np.asarray(pc.list_flatten(queries["cones"]))):
        if cone in item_rows_by_cone:
            cone_queries = query_data.take(query_rows[indices]).to_batches()
            cone_items = items.take(item_rows_by_cone[cone])
            matches = list(find_top_k_matches(cone_queries, cone_items, k, score_dtype))
            candidates = candidates + matches
            n_added = n_added + sum(map(len, matches))
        if n_added > k * len(queries):
            candidates = _top_k_per_query(
                pa.Table.from_batches(candidates, schema), k
            ).to_batches()
            n_added = 0
    return _top_k_per_query(pa.Table.from_batches(candidates, schema), k)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def match_schema(score_dtype: str) -> pa.Schema:
    """Return the base output schema of `find_top_k_matches`."""
    types = {
        "query_id": "int64",
        "rank_no": "int32",
        "item_id": "int64",
        "score": score_dtype,
    }
    return pa.schema(types)


def fit_centroids(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means, seeded with the first `n_centroids` vectors."""
    unit_vectors = _l2_normalize(vectors)
    centroids = unit_vectors[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(unit_vectors), TILE_SIZE):
            tile = unit_vectors[start : start + TILE_SIZE]
            np.add.at(sums, find_nearest_centroids(tile, centroids)[0], tile)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), centroids
        )
    return centroids


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and the angle to it (pi/2 for a zero vector)."""
    cosines = _l2_normalize(vectors) @ centroids.T
    return cosines.argmax(axis=1), np.arccos(cosines.max(axis=1).clip(-1, 1))


def find_candidate_cones(
    queries: pa.RecordBatch, cones: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, cone) row indices for which an item could reach the query's ``floor``."""
    candidate_masks = []
    for tile in tiles([queries], len(cones)):
        thresholds = np.fmax(np.asarray(tile["floor"]), -np.inf)
        candidate_masks.append(
            cone_upper_bounds(to_matrix(tile["features"]), cones) >= thresholds[:, None]
        )
    return np.nonzero(np.concatenate(candidate_masks))


def cone_upper_bounds(vectors: np.ndarray, cones: pa.Table) -> np.ndarray:
    """Compute an upper bound on each vector's dot product with any item in each cone.

    An item lies within its cone's angular spread. It is also closer to its own centroid than to
    the vector's nearest centroid, so it lies beyond the hyperplane that bisects the two.
    """
    spread, min_norms, max_norms = (
        np.asarray(cones[c]) for c in ("spread", "shortest", "longest")
    )
    centroids = to_matrix(cones["axis"])
    cosines = (_l2_normalize(vectors) @ centroids.T).clip(-1, 1)
    spread_bounds = np.cos((np.arccos(cosines) - spread).clip(min=0))
    nearest = cosines.argmax(axis=1)
    squared_norms = (centroids**2).sum(axis=1)
    centroid_dists = np.sqrt(
        (
            squared_norms[nearest, None]
            + squared_norms
            - 2 * centroids[nearest] @ centroids.T
        ).clip(min=0)
    )
    hyperplane_dists = (cosines.max(axis=1, keepdims=True) - cosines) / (
        centroid_dists + _SCORE_TOLERANCE
    )
    max_cosines = np.minimum(
        spread_bounds, np.sqrt((1 - hyperplane_dists**2).clip(min=0))
    )
    unit_bounds = (
        np.where(max_cosines > 0, max_norms, min_norms) * max_cosines
        + _SCORE_TOLERANCE * max_norms
    )
    return np.linalg.norm(vectors, axis=1, keepdims=True) * unit_bounds


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("item_id", "ascending"),
    ]
    matches = matches.sort_by(sort_keys)
    query_ids = np.asarray(matches["query_id"])
    ranks = np.arange(1, len(query_ids) + 1) - np.searchsorted(query_ids, query_ids)
    return matches.set_column(1, "rank_no", pa.array(ranks, pa.int32())).filter(
        ranks <= k
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _unit_score_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's score against a unit-norm item."""
    return np.linalg.norm(vectors, axis=1) * (1 + _SCORE_TOLERANCE)


def _with_score_thresholds(
    matches: tuple, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Flag queries whose upper bound reaches their k-th score, and append that score at rank 0."""
    rows, ranks, _, scores = matches
    thresholds = np.full(len(upper_bounds), -np.inf, scores.dtype)
    thresholds[rows[ranks == k]] = scores[ranks == k]
    is_open = upper_bounds >= _subtract_tolerance(thresholds)
    open_rows = np.flatnonzero(is_open)
    zeros = np.zeros_like(open_rows)
    rows, *columns = map(
        np.append, matches, (open_rows, zeros, zeros, thresholds[open_rows])
    )
    return rows, *columns, is_open[rows]


def _scan_items(
    query_vectors: np.ndarray,
    exclusions: tuple,
    item_ids: np.ndarray,
    item_vectors: np.ndarray,
    top_k: "_Leaders",
) -> None:
    """Scan items in descending norm order, dropping each query once none can reach its threshold.

    The stride grows as the number of active queries shrinks.
    """
    unit_bounds, (excluded_rows, excluded_items), start, stride = (
        _unit_score_bounds(query_vectors),
        exclusions,
        0,
        0,
    )
    while (start := start + stride) < len(item_vectors):
        is_active = unit_bounds * np.linalg.norm(item_vectors[start]) >= top_k.bar
        active_rows = np.flatnonzero(is_active)
        if active_rows.size == 0:
            break
        n_items = min(
            max(start, _ITEMS_PER_STEP), _ITEMS_PER_STEP * TILE_SIZE // len(active_rows)
        )
        stride = top_k.n_lanes * max(1, n_items // top_k.n_lanes)
        scores = _padded_scores(
            item_vectors[start : start + stride],
            query_vectors[active_rows],
            top_k.n_lanes,
        )
        to_mask = np.arange(*np.searchsorted(excluded_items, [start, start + stride]))
        to_mask = to_mask[is_active[excluded_rows[to_mask]]]
        scores[
            excluded_items[to_mask] - start,
            np.searchsorted(active_rows, excluded_rows[to_mask]),
        ] = -np.inf
        top_k.offer(scores, item_ids[start:], active_rows)


class _Leaders:
    """Top-k accumulator for a batch of queries. `bar` holds each query's score threshold.

    Items are assigned to lanes round-robin, and each query tracks its maximum score per lane.
    At least k items have reached the k-th largest lane maximum, so only the few candidates at or
    above that score need to be kept and sorted.
    """

    def __init__(self, min_scores: np.ndarray, k: int, score_dtype: str):
        self.k, self.n_lanes = k, _LANES_PER_MATCH * k
        self.bar = np.fmax(_subtract_tolerance(min_scores), np.finfo(np.float64).min)
        self._lanes = np.full((len(min_scores), self.n_lanes), -np.inf)
        self._rows = self._ids = np.empty(0, np.int64)
        self._scores = np.empty(0, score_dtype)

    def offer(
        self, scores: np.ndarray, item_ids: np.ndarray, query_rows: np.ndarray
    ) -> None:
        """Update the candidates for `query_rows` with the `_padded_scores` of `item_ids`."""
        lane_scores = scores.reshape(-1, self.n_lanes, len(query_rows))
        lane_max = lane_scores.max(axis=0)
        self._lanes[query_rows] = running_max = np.maximum(
            self._lanes[query_rows], lane_max.T
        )
        self.bar[query_rows] = thresholds = np.maximum(
            self.bar[query_rows], _subtract_tolerance(np.sort(running_max)[:, -self.k])
        )
        self._keep(self._scores >= self.bar[self._rows])

        lane, column = np.nonzero(lane_max >= thresholds)
        lane_offset, pair_index = np.nonzero(
            lane_scores[:, lane, column] >= thresholds[column]
        )
        item_index = lane_offset * self.n_lanes + lane[pair_index]
        column = column[pair_index]
        self._rows = np.append(self._rows, query_rows[column])
        self._ids = np.append(self._ids, item_ids[item_index])
        self._scores = np.append(
            self._scores, scores[item_index, column].astype(self._scores.dtype)
        )
        # Only tied scores can accumulate above the threshold.
        if len(self._rows) > self._lanes.size:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Prune to each query's top k, and return the query rows, ranks, item ids and scores."""
        self._keep(np.lexsort((self._ids, -self._scores, self._rows)))
        ranks = np.arange(1, len(self._rows) + 1) - np.searchsorted(
            self._rows, self._rows
        )
        self._keep(ranks <= self.k)
        return self._rows, ranks[ranks <= self.k], self._ids, self._scores

    def _keep(self, indexer: np.ndarray) -> None:
        self._rows, self._ids = self._rows[indexer], self._ids[indexer]
        self._scores = self._scores[indexer]


def _padded_scores(
    item_vectors: np.ndarray, query_vectors: np.ndarray, n_lanes: int
) -> np.ndarray:
    """Compute the item-by-query score matrix, padded with -inf rows to a multiple of `n_lanes`."""
    scores = np.empty(
        (len(item_vectors) + -len(item_vectors) % n_lanes, len(query_vectors))
    )
    np.matmul(item_vectors, query_vectors.T, out=scores[: len(item_vectors)])
    scores[len(item_vectors) :] = -np.inf
    return scores


def _subtract_tolerance(scores: np.ndarray) -> np.ndarray:
    return scores - _SCORE_TOLERANCE * np.abs(scores)


def _excluded_indices(
    excluded_ids: pa.ListArray, item_ids: np.ndarray, id_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exclusion's query row and item index, sorted by index. `id_order` sorts `item_ids`."""
    flat_ids = np.asarray(pc.list_flatten(excluded_ids))
    item_indices = id_order[
        np.searchsorted(item_ids, flat_ids, sorter=id_order) % len(item_ids)
    ]
    item_indices[item_ids[item_indices] != flat_ids] = -1
    order = np.argsort(item_indices)
    return np.asarray(pc.list_parent_indices(excluded_ids))[order], item_indices[order]
