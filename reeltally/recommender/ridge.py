"""Executor-side batched ridge regression for `reeltally.recommender.least_squares`.

Each id's ``sums`` hold its normal equation terms. A rating y with fixed vector x contributes the
upper triangle of x x' in row-major order, then x y, then 1.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reeltally.recommender.kernels import to_matrix, tiles

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of ratings per matrix multiplication, which bounds memory usage.
_RATINGS_PER_BATCH = 8_192


class _NormalEquations(NamedTuple):
    ids: np.ndarray
    is_split: np.ndarray
    terms: np.ndarray


class RatingLists:
    """Concatenated rating lists of lengths `counts`, with `stars` and row indices into `fixed`.

    `fixed` comes from `build_vector_table`. A trailing zero rating points to its zero row and is
    used for padding.
    """

    def __init__(
        self,
        counts: np.ndarray,
        stars: np.ndarray,
        vector_indices: np.ndarray,
        fixed: np.ndarray,
    ) -> None:
        self.counts = np.asarray(counts, np.int64)
        self.rank = fixed.shape[1]
        self._starts = self.counts.cumsum() - self.counts
        self._stars = np.append(stars, stars.dtype.type(0))
        self._fixed = fixed
        self._places = np.concatenate([vector_indices, [-1]], dtype=np.int32)

    def vectors(self, reg: float) -> np.ndarray:
        """Return the ridge regression solution for each list.

        As (X'X + cI)^-1 X'y equals X'(XX' + cI)^-1 y, short lists use the smaller dual system.
        """
        vectors = np.empty((len(self.counts), self.rank, 1), np.float32)
        for rows in _bucket_by_count(self.counts):
            max_count = self.counts[rows].max()
            penalty = reg * self.counts[rows, None, None]
            if max_count < self.rank:
                x, y = self._padded(rows, np.arange(max_count))
                vectors[rows] = x.mT @ np.linalg.solve(
                    x @ x.mT + penalty * np.eye(max_count), y
                )
            else:
                xtx, xty = self._products(rows)
                vectors[rows] = np.linalg.solve(xtx + penalty * np.eye(self.rank), xty)
        return vectors[..., 0]

    def sums(self, indices: np.ndarray) -> np.ndarray:
        """Compute the ``sums`` of the lists at `indices`."""
        terms = np.empty((len(indices), term_count(self.rank)))
        upper = np.triu_indices(self.rank)
        terms[:, -1] = self.counts[indices]
        for rows in _bucket_by_count(self.counts[indices]):
            xtx, xty = self._products(indices[rows])
            terms[rows, :-1] = np.column_stack([xtx[:, *upper], xty[..., 0]])
        return terms

    def misfit(self, vectors: np.ndarray) -> tuple[float, float]:
        """Sum the squared errors and squared norms over all ratings, given each list's vector."""
        squared_errors = 0.0
        squared_norms = 0.0
        n_ratings = self.counts.sum()
        for start in range(0, n_ratings, _RATINGS_PER_BATCH):
            indices = np.arange(start, min(start + _RATINGS_PER_BATCH, n_ratings))
            solved = vectors[
                np.searchsorted(self._starts, indices, "right") - 1
            ].astype(np.float64)
            fixed = self._fixed.take(self._places[indices], axis=0).astype(np.float64)
            predictions = np.einsum("ij,ij->i", solved, fixed).astype(np.float32)
            squared_errors += np.square(
                self._stars[indices].astype(np.float64) - predictions
            ).sum()
            squared_norms += np.square(solved).sum() + np.square(fixed).sum()
        return squared_errors, squared_norms

    def _products(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_count = self.counts[rows].max()
        xtx = 0.0
        xty = 0.0
        for start in range(0, max_count, _RATINGS_PER_BATCH):
            x, y = self._padded(
                rows, np.arange(start, min(start + _RATINGS_PER_BATCH, max_count))
            )
            xtx, xty = xtx + x.mT @ x, xty + x.mT @ y
        return xtx, xty

    def _padded(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's fixed vectors and ratings at `columns`, zero-padded past its end."""
        indices = np.where(
            columns < self.counts[rows, None], self._starts[rows, None] + columns, -1
        )
        x = self._fixed.take(self._places[indices], axis=0)
        return x.astype(np.float64, copy=False), self._stars[indices, None].astype(
            np.float64
        )


def term_count(rank: int) -> int:
    """Return the length of an id's ``sums``."""
    return rank * (rank + 3) // 2 + 1


def build_vector_table(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate the vectors in `parts` and append a zero vector for padding."""
    return np.concatenate([*parts, np.zeros((1, parts[0].shape[1]), parts[0].dtype)])


def unpack_block_ratings(block: pa.Table, fixed: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert a block and the `fixed` vectors it references into `RatingLists` arguments."""
    vector_indices = pc.index_in(pc.list_flatten(block["other_id"]), fixed["id"])
    arrays = (
        pc.list_value_length(block["rating"]),
        pc.list_flatten(block["rating"]),
        vector_indices,
    )
    vectors = np.asarray(pc.list_flatten(fixed["features"])).reshape(len(fixed), -1)
    return *map(np.asarray, arrays), build_vector_table([vectors])


def solve_ratings(
    batches: Iterator[pa.RecordBatch], reg: float
) -> Iterator[pa.RecordBatch]:
    """Solve for each id's vector from ratings sorted by id. Split ids also get their ``sums``."""
    return (
        _solve(equations, reg)
        for equations in _sum_consecutive_ids(
            map(_build_normal_equations, tiles(batches))
        )
    )


def solve_block(block: pa.Table, fixed: pa.Table, reg: float) -> pa.Table:
    """Solve for each id's vector given the `fixed` vectors, and list the ``blocks`` that need it.

    Ids with similar rating counts are stacked to allow batched matrix multiplication.
    """
    rating_lists = RatingLists(*unpack_block_ratings(block, fixed))
    is_split = np.asarray(block["is_split"])
    sums = _to_list_array(
        is_split * term_count(rating_lists.rank),
        rating_lists.sums(np.flatnonzero(is_split)),
    )
    solved = vectors_to_record_batch(
        np.asarray(block["id"]), rating_lists.counts, rating_lists.vectors(reg)
    )

    row_indices = np.repeat(np.arange(len(block)), rating_lists.counts)
    routing_keys = np.sort(
        row_indices << 32 | np.asarray(pc.list_flatten(block["other_block"]))
    )
    routing_keys = routing_keys[np.append(True, routing_keys[1:] != routing_keys[:-1])]
    blocks = _to_list_array(
        np.bincount(routing_keys >> 32), routing_keys.astype(np.int32)
    )
    return pa.table(solved.append_column("sums", sums).append_column("blocks", blocks))


def solve_shards(
    batches: Iterator[pa.RecordBatch], reg: float
) -> Iterator[pa.RecordBatch]:
    """Merge each id's per-shard ``sums`` and solve for its vector. Input must be sorted by id."""
    shards = (
        _NormalEquations(
            np.asarray(batch["id"]),
            np.zeros(len(batch), bool),
            to_matrix(batch["sums"]),
        )
        for batch in tiles(batches)
    )
    return (_solve(equations, reg) for equations in _sum_consecutive_ids(shards))


def solve_normal_equations(terms: np.ndarray, reg: float) -> np.ndarray:
    """Solve the regularised normal equations for each row of ``sums``."""
    rank = math.isqrt(2 * terms.shape[1]) - 1
    row, column = np.triu_indices(rank)
    term_indices = np.empty((rank, rank), int)
    term_indices[row, column] = term_indices[column, row] = np.arange(len(row))
    xty = terms[:, len(row) : -1]
    counts = terms[:, -1]
    systems = terms[:, term_indices] + reg * counts[:, None, None] * np.eye(rank)
    return np.linalg.solve(systems, xty[..., None])[..., 0].astype(np.float32)


def vectors_to_record_batch(
    ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with one row of ``id``, ``n_ratings`` and ``features`` per vector."""
    features = _to_list_array(np.full(len(ids), vectors.shape[1]), vectors)
    return pa.record_batch(
        {"id": ids, "n_ratings": counts.astype(np.int64), "features": features}
    )


def _bucket_by_count(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices in bounded-size groups whose `counts` differ by less than 50%."""
    buckets = np.ceil(2 * np.log2(counts))
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        batch_size = max(1, _RATINGS_PER_BATCH // counts[rows].max())
        yield from np.split(rows, range(batch_size, len(rows), batch_size))


def _build_normal_equations(batch: pa.RecordBatch) -> _NormalEquations:
    x = to_matrix(batch["features"]).T.copy()
    y = np.asarray(batch["rating"])
    terms = np.empty((term_count(len(x)), len(y)))
    offset = 0
    for factor, features in [*((x[i], x[i:]) for i in range(len(x))), (y, x)]:
        np.multiply(factor, features, out=terms[offset : offset + len(features)])
        offset += len(features)
    terms[-1] = 1
    return _NormalEquations(
        np.asarray(batch["id"]), np.asarray(batch["is_split"]), terms.T
    )


def _sum_consecutive_ids(
    chunks: Iterator[_NormalEquations],
) -> Iterator[_NormalEquations]:
    """Sum the terms of consecutive equal ids.

    Each chunk's last id is buffered, since its rows may continue in the next chunk.
    """
    pending = None
    for ids, is_split, terms in chunks:
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        aggregated = _NormalEquations(
            ids[starts], is_split[starts], np.add.reduceat(terms, starts)
        )
        if pending and pending.ids[0] == ids[0]:
            aggregated.terms[0] += pending.terms[0]
        elif pending:
            aggregated = _NormalEquations(
                *map(np.concatenate, zip(pending, aggregated))
            )
        pending = _NormalEquations(*(column[-1:] for column in aggregated))
        if len(aggregated.ids) > 1:
            yield _NormalEquations(*(column[:-1] for column in aggregated))
    if pending:
        yield pending


def _solve(equations: _NormalEquations, reg: float) -> pa.RecordBatch:
    ids, is_split, terms = equations
    solved = vectors_to_record_batch(
        ids, terms[:, -1], solve_normal_equations(terms, reg)
    )
    return solved.append_column(
        "sums", _to_list_array(is_split * terms.shape[1], terms[is_split])
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values.ravel()
    )
