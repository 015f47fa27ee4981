"""Executor-side steps of `reeltally.recommender.panels`, which process data in bounded chunks.

A panel is a partition of users. A piece is a sub-partition of a panel's users, or a hash partition
of movies. A packet is a row whose ``arrays`` hold the values of many ids, since the overhead of one
Spark row per id would exceed the data itself.
"""

import ctypes
import struct
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from reeltally.recommender.kernels import TILE_SIZE, group_indices
from reeltally.recommender.ridge import (
    RatingLists,
    unpack_block_ratings,
    solve_normal_equations,
    term_count,
    vectors_to_record_batch,
    build_vector_table,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input row types, in the order a panel's task reads them.
MOVIE_VECTORS, BY_USER, BY_MOVIE = range(3)

# Sentinel for partial sums that don't come from a panel, and for the model's output vectors.
NO_PANEL = -1

PACKET_SCHEMA = pa.schema(
    {"panel": pa.int32(), "piece": pa.int32(), "arrays": pa.list_(pa.binary())}
)
RATINGS_SCHEMA = pa.schema(
    [("step", pa.int32()), ("user_piece", pa.int32()), *PACKET_SCHEMA]
)

_PARTITIONED_COLUMNS = ["user_id", "movie_id", "rating", "home"]

# Target number of ratings per piece. Pieces skewed by popular movies are read in chunks.
PIECE_RATINGS = 250_000
_RUN_RATINGS = 3 * PIECE_RATINGS // 2

# Number of ratings to buffer before packing, so that each partition's packet holds many ratings.
_DEAL_RATINGS = 4 * PIECE_RATINGS

# Compressed array header: dtype, element count, width (0 for 1-D arrays), and whether the values
# are delta-encoded.
_HEADER_FORMAT = "<3sqi?"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# mallopt parameters that limit the freed blocks and top-of-heap space the C allocator retains.
_M_MMAP_THRESHOLD, _M_TRIM_THRESHOLD = -3, -1

# The mmap threshold during a step, and the value that dynamic tuning would otherwise reach.
_SMALL_BLOCK_BYTES = 4 << 20
_USUAL_BLOCK_BYTES = 32 << 20

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def pack_ratings(
    batches: Iterator[pa.RecordBatch], n_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Compress ratings into packets by ``home`` partition. Packets are far smaller than rows."""
    for chunk in _chunk_by_size(filter(len, batches), len, _DEAL_RATINGS):
        table = pa.Table.from_batches(chunk)
        users, movies, stars, partition_ids = (
            np.asarray(table[name]) for name in _PARTITIONED_COLUMNS
        )
        rows = []
        for partition_id, indices in group_indices(partition_ids):
            order = indices[np.argsort(users[indices])]
            rows.append(
                _encode_packet(
                    *divmod(partition_id, n_pieces),
                    users[order],
                    movies[order],
                    stars[order],
                )
            )
        yield pa.RecordBatch.from_pylist(rows, PACKET_SCHEMA)


def cut_packets(
    batches: Iterator[pa.RecordBatch], n_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Decode one ``home`` partition's `pack_ratings` output and apply `partition_ratings`."""
    if rows := list(_rows(batches)):
        columns = [
            _decompress_arrays(*parts)
            for parts in zip(*(row["arrays"] for row in rows))
        ]
        partition_ids = np.full(
            len(columns[0]), rows[0]["panel"] * n_pieces + rows[0]["piece"], np.int32
        )
        yield from partition_ratings(
            [pa.record_batch([*columns, partition_ids], _PARTITIONED_COLUMNS)], n_pieces
        )


def partition_ratings(
    batches: Iterator[pa.RecordBatch], n_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Group the ratings of one ``home`` partition (a user piece) by user and by movie piece."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(batches)
    panel, user_piece = divmod(table["home"][0].as_py(), n_pieces)
    users, movies, stars = (
        np.asarray(table[name]) for name in ("user_id", "movie_id", "rating")
    )
    order = np.lexsort((users, movies, pieces := _hash_partition(movies, n_pieces)))
    movies = movies[order]
    stars = stars[order]
    pieces = pieces[order]
    user_ids, user_indices, counts = np.unique(
        users[order], return_inverse=True, return_counts=True
    )
    user_order = np.argsort(user_indices, kind="stable")
    movie_ids, movie_indices = np.unique(movies, return_inverse=True)
    arrays = (
        user_ids,
        counts,
        movie_ids,
        movie_indices.astype(np.int32)[user_order],
        stars[user_order],
    )
    rows = [_encode_packet(panel, user_piece, *arrays) | {"step": BY_USER}]
    for piece, indices in group_indices(pieces):
        row = _encode_packet(
            panel,
            piece,
            movies[indices],
            stars[indices],
            user_indices[indices].astype(np.int32),
        )
        rows.append(row | {"step": BY_MOVIE, "user_piece": user_piece})
    yield pa.RecordBatch.from_pylist(rows, RATINGS_SCHEMA)


def releasing(
    step: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `step`, then release freed memory to the operating system.

    Panels move between workers, so each idle worker would otherwise retain a panel's memory.
    ``malloc_trim`` skips the top of per-thread heaps, so the thresholds are lowered during `step`.
    """
    _retain_freed_memory(_SMALL_BLOCK_BYTES)
    try:
        yield from step(batches)
    finally:
        _retain_freed_memory(_USUAL_BLOCK_BYTES)
    pa.default_memory_pool().release_unused()
    _call_allocator("malloc_trim", 0)


def init_vectors(ids: np.ndarray, seeds: Sequence[int]) -> np.ndarray:
    """Initialise unit vectors from seeded XXH64 hashes of `ids`, matching `init_block_vectors`."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXH64_PRIMES)
    mixed = _rotate_left(ids.astype(np.uint64)[:, None] * prime2, 31) * prime1
    hashes = (
        _rotate_left(mixed ^ (np.array(seeds).astype(np.uint64) + prime5 + 8), 27)
        * prime1
        + prime4
    )
    for shift, factor in ((33, prime2), (29, prime3), (32, 1)):
        hashes = (hashes ^ hashes >> shift) * factor
    vectors = hashes.view(np.int64).astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def user_vectors(
    batches: Iterator[pa.RecordBatch], reg: float, n_threads: int = 1
) -> Iterator[pa.RecordBatch]:
    """Compute the factor vector of each user in the input panels."""

    def build_batch(
        users: np.ndarray, rating_lists: RatingLists, vectors: np.ndarray
    ) -> pa.RecordBatch:
        return vectors_to_record_batch(users, rating_lists.counts, vectors)

    return _solve_and_report_users(batches, reg, n_threads, build_batch)


def user_misfits(
    batches: Iterator[pa.RecordBatch], reg: float, n_threads: int = 1
) -> Iterator[pa.RecordBatch]:
    """Compute the rating count and loss terms for each user piece in the input panels."""

    def build_batch(
        _: np.ndarray, rating_lists: RatingLists, vectors: np.ndarray
    ) -> pa.RecordBatch:
        totals = [
            [total]
            for total in (rating_lists.counts.sum(), *rating_lists.misfit(vectors))
        ]
        return pa.record_batch(totals, ["n_train", "squared_errors", "squared_lengths"])

    return _solve_and_report_users(batches, reg, n_threads, build_batch)


def panel_sums(
    batches: Iterator[pa.RecordBatch],
    reg: float,
    dtype: str,
    seeds: Sequence[int] = (),
    n_threads: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Solve for user vectors, or initialise them from `seeds`, and yield per-movie partial sums."""

    def compute_piece_vectors(row: dict) -> tuple[int, np.ndarray]:
        if seeds:
            return row["piece"], init_vectors(
                _decompress_arrays(row["arrays"][0]), seeds
            )
        return row["piece"], solve(row)[-1]

    for (_, step), rows in groupby(_rows(batches), itemgetter("panel", "step")):
        if step == MOVIE_VECTORS:
            vectors_by_piece = {}
            solve = _make_user_solver(rows, reg)
        elif step == BY_USER:
            vectors_by_piece, solve = (
                dict(_parallel_map(compute_piece_vectors, rows, n_threads)),
                None,
            )
        else:
            yield from _parallel_map(
                partial(_build_sums_packet, vectors_by_piece, dtype),
                _runs(rows),
                n_threads,
            )


def block_sums(block: pa.Table, fixed: pa.Table, n_pieces: int, dtype: str) -> pa.Table:
    """Compute `panel_sums` packets for a movie block, given its users' `fixed` vectors."""
    counts, stars, vector_indices, vectors = unpack_block_ratings(block, fixed)
    movies = np.repeat(np.asarray(block["id"]), counts)
    rows = []
    for piece, indices in group_indices(_hash_partition(movies, n_pieces)):
        ratings = (
            movies[indices],
            stars[indices],
            build_vector_table([vectors[vector_indices[indices]]]),
        )
        rows.append(_encode_packet(NO_PANEL, piece, *_compact_ratings(*ratings, dtype)))
    return pa.Table.from_pylist(rows, PACKET_SCHEMA)


def solve_movies(packets: pa.Table, reg: float) -> pa.Table:
    """Solve for one piece's movie vectors from its `panel_sums` packets.

    Return a `NO_PANEL` packet with all vectors, plus a packet per panel with those it needs.
    """
    panels = np.asarray(packets["panel"])
    piece = packets["piece"][0].as_py()
    decoded = [_decode_packet(row) for row in _rows(packets.to_batches(1))]
    source_panels = np.repeat(panels, [len(arrays[0]) for arrays in decoded])
    movies, counts, is_aggregated, sums, stars, vectors = map(
        np.concatenate, zip(*decoded)
    )
    del decoded
    ids, movie_indices = np.unique(movies, return_inverse=True)

    raw_indices = np.repeat(movie_indices[~is_aggregated], counts[~is_aggregated])
    unique_raw_indices, raw_counts = np.unique(raw_indices, return_counts=True)
    order = np.argsort(raw_indices, kind="stable")
    rating_lists = RatingLists(
        raw_counts, stars[order], order, build_vector_table([vectors])
    )
    terms = np.zeros((len(ids), term_count(rating_lists.rank)))
    terms[unique_raw_indices] = rating_lists.sums(np.arange(len(unique_raw_indices)))
    aggregated_indices = movie_indices[is_aggregated]
    for column, values in enumerate(sums.T):
        terms[:, column] += np.bincount(aggregated_indices, values, len(ids))
    terms[:, -1] = np.bincount(movie_indices, counts)
    tiles = np.split(terms, range(TILE_SIZE, len(ids), TILE_SIZE))
    solved = np.concatenate([solve_normal_equations(tile, reg) for tile in tiles])

    rows = [_encode_packet(NO_PANEL, piece, ids, terms[:, -1], solved)]
    for panel, indices in group_indices(source_panels):
        if panel != NO_PANEL:
            required_indices = np.flatnonzero(np.bincount(movie_indices[indices]))
            rows.append(
                _encode_packet(
                    panel, piece, ids[required_indices], solved[required_indices]
                )
            )
    return pa.Table.from_pylist(rows, PACKET_SCHEMA)


def movie_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the `NO_PANEL` packets from `solve_movies` into one vector row per movie."""
    return (vectors_to_record_batch(*_decode_packet(row)) for row in _rows(batches))


def _retain_freed_memory(max_bytes: int) -> None:
    _call_allocator("mallopt", _M_MMAP_THRESHOLD, max_bytes)
    _call_allocator("mallopt", _M_TRIM_THRESHOLD, 2 * max_bytes)


def _call_allocator(name: str, *args: int) -> None:
    if sys.platform == "linux" and (func := getattr(ctypes.CDLL(None), name, None)):
        func(*args)


def _parallel_map(func: Callable, items: Iterable, n_threads: int) -> Iterator:
    """Map `func` over `items` in order, prefetching just enough to keep the thread pool busy."""
    with ThreadPoolExecutor(n_threads) as pool:
        futures = deque()
        for item in items:
            futures.append(pool.submit(func, item))
            if len(futures) > n_threads:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def _solve_and_report_users(
    batches: Iterator[pa.RecordBatch], reg: float, n_threads: int, build_batch: Callable
) -> Iterator[pa.RecordBatch]:
    """Solve each user piece and pass its ids, ratings and vectors to `build_batch`."""
    for (_, step), rows in groupby(_rows(batches), itemgetter("panel", "step")):
        if step == MOVIE_VECTORS:
            solve = _make_user_solver(rows, reg)
        else:
            yield from _parallel_map(
                lambda row, solve=solve: build_batch(*solve(row)), rows, n_threads
            )


def _make_user_solver(
    packets: Iterable[dict], reg: float
) -> Callable[[dict], tuple] | None:
    """Return a user-piece solver for the movie vectors in `packets`, or None if there are none."""
    ids, buffer = [], bytearray()
    # Grow the buffer in place; concatenating at the end would hold the catalog in memory twice.
    for movies, vectors in (
        _decode_packet(packet) for packet in packets if packet["arrays"]
    ):
        ids.append(movies)
        buffer += vectors.data
    if not ids:
        return None
    buffer += bytes(vectors[0].nbytes)
    index = pd.Index(np.concatenate(ids))
    fixed = np.frombuffer(buffer, vectors.dtype).reshape(-1, vectors.shape[1])
    # Warm up the index: the first lookup builds its hash table and is not thread-safe.
    index.get_indexer(index[:1].repeat(2))

    def solve(row: dict) -> tuple[np.ndarray, RatingLists, np.ndarray]:
        users, counts, movie_ids, movie_indices, stars = _decode_packet(row)
        rating_lists = RatingLists(
            counts,
            stars,
            index.get_indexer(movie_ids).astype(np.int32)[movie_indices],
            fixed,
        )
        return users, rating_lists, rating_lists.vectors(reg)

    return solve


def _runs(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Split each movie piece's rows into chunks with a bounded number of ratings."""
    for _, packets in groupby(rows, itemgetter("piece")):
        yield from _chunk_by_size(
            packets, lambda packet: _size(packet["arrays"][0]), _RUN_RATINGS
        )


def _chunk_by_size(
    items: Iterable, size: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group `items` into chunks, ending each once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _build_sums_packet(
    users: dict[int, np.ndarray], dtype: str, run: list[dict]
) -> pa.RecordBatch:
    """Build the partial-sums packet for the chunk `run`. `users` maps user pieces to vectors."""
    columns = list(zip(*(packet["arrays"] for packet in run)))
    movies, stars, user_indices = (_decompress_arrays(*column) for column in columns)
    vectors = np.zeros(
        (len(user_indices) + 1, users[run[0]["user_piece"]].shape[1]), np.float32
    )
    for packet, (start, end) in zip(
        run, pairwise(accumulate(map(_size, columns[0]), initial=0))
    ):
        vectors[start:end] = users[packet["user_piece"]].take(
            user_indices[start:end], axis=0
        )
    del user_indices
    row = _encode_packet(
        run[0]["panel"],
        run[0]["piece"],
        *_compact_ratings(movies, stars, vectors, dtype),
    )
    return pa.RecordBatch.from_pylist([row], PACKET_SCHEMA)


def _compact_ratings(
    movies: np.ndarray, stars: np.ndarray, vectors: np.ndarray, dtype: str
) -> tuple[np.ndarray, ...]:
    """Pre-aggregate each movie's ratings into sums, or keep them raw if that takes fewer bytes."""
    order = np.argsort(movies, kind="stable")
    movies, stars = movies[order], stars[order]
    starts = np.flatnonzero(np.append(True, movies[1:] != movies[:-1]))
    rating_lists = RatingLists(
        np.diff(starts, append=len(movies)), stars, order, vectors
    )
    is_aggregated = (
        rating_lists.counts * vectors[0].nbytes
        > term_count(rating_lists.rank) * np.dtype(dtype).itemsize
    )
    sums = rating_lists.sums(np.flatnonzero(is_aggregated))[:, :-1].astype(dtype)
    is_raw = np.repeat(~is_aggregated, rating_lists.counts)
    return (
        movies[starts],
        rating_lists.counts,
        is_aggregated,
        sums,
        stars[is_raw],
        vectors[order[is_raw]],
    )


def _hash_partition(movies: np.ndarray, n_pieces: int) -> np.ndarray:
    return (pd.util.hash_array(movies) % n_pieces).astype(np.int32)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (64 - bits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _encode_packet(panel: int, piece: int, *arrays: np.ndarray) -> dict:
    return {
        "panel": panel,
        "piece": piece,
        "arrays": [_compress_array(array) for array in arrays],
    }


def _decode_packet(row: dict) -> list[np.ndarray]:
    return [_decompress_arrays(packed) for packed in row["arrays"]]


def _compress_array(array: np.ndarray) -> bytes:
    """Compress `array` losslessly, byte-shuffling it first because high-order bytes vary little.

    Ascending ids are delta-encoded, since the deltas stay small however large the ids are.
    """
    (width,) = array.shape[1:] or [0]
    use_deltas = (
        array.dtype.kind == "i" and not width and (array[1:] >= array[:-1]).all()
    )
    if use_deltas:
        array = np.concatenate([array[:1], array[1:] - array[:-1]])
    planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel()
    header = struct.pack(
        _HEADER_FORMAT, array.dtype.str.encode(), array.size, width, use_deltas
    )
    return header + pa.compress(planes, "zstd", asbytes=True)


def _size(packed: bytes) -> int:
    return struct.unpack_from(_HEADER_FORMAT, packed)[1]


def _decompress_arrays(*parts: bytes) -> np.ndarray:
    """Decompress and concatenate `_compress_array` outputs that share a dtype and width."""
    headers = (struct.unpack_from(_HEADER_FORMAT, part) for part in parts)
    (dtype, *_), sizes, (width, *_), delta_flags = zip(*headers)
    array = np.empty(sum(sizes), dtype.decode())
    frames = b"".join(part[_HEADER_BYTES:] for part in parts)
    itemsize = array.itemsize
    raw = pa.decompress(frames, array.nbytes, "zstd", asbytes=True)
    spans = list(zip(sizes, accumulate(sizes, initial=0)))
    planes = [
        np.ndarray((itemsize, size), np.uint8, raw, start * itemsize)
        for size, start in spans
    ]
    for byte_index, plane in enumerate(np.concatenate(planes, axis=1)):
        array.view(np.uint8)[byte_index::itemsize] = plane
    for size, start in compress(spans, delta_flags):
        deltas = array[start : start + size]
        deltas.cumsum(dtype=deltas.dtype, out=deltas)
    return array.reshape(-1, width) if width else array
