"""Tests that a panel task holds only its factors and one piece of ratings in memory at a time."""

import mmap
import threading
import tracemalloc
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from reeltally.recommender import pieces


def measure_peak_bytes(batches: Iterator[pa.RecordBatch]) -> int:
    """Return the peak memory, in bytes, used to materialize `batches`."""
    tracemalloc.start()
    try:
        list(batches)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def peak_bytes_and_counts(n_pieces: int) -> tuple[int, list[int]]:
    """Aggregate a one-movie panel (20,000 ratings per piece); return peak bytes and rating counts."""
    rows = [{"panel": 0, "step": pieces.MOVIE_VECTORS}]
    for piece_id in range(n_pieces):
        users = np.arange(20_000) % 50 + 50 * piece_id
        ones = np.ones_like(users)
        ratings = {
            "home": ones * piece_id,
            "user_id": users,
            "movie_id": ones,
            "rating": ones * 4.0,
        }
        (partitioned,) = pieces.partition_ratings([pa.record_batch(ratings)], n_pieces)
        rows += partitioned.to_pylist()
    panel = pa.Table.from_pylist(rows, pieces.RATINGS_SCHEMA).sort_by("step")
    tracemalloc.start()
    try:
        sums = list(
            pieces.panel_sums(panel.to_batches(1), 0.1, "float32", seeds=range(12))
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    solved = pieces.solve_movies(pa.Table.from_batches(sums), 0.1)
    (movies,) = pieces.movie_vectors(solved.slice(0, 1).to_batches())
    return peak, movies["n_ratings"].to_pylist()


def test_peak_memory_stays_flat_when_hot_movie_ratings_grow_tenfold(monkeypatch):
    monkeypatch.setattr(pieces, "_RUN_RATINGS", 30_000)
    (small_peak, small_counts), (large_peak, large_counts) = map(
        peak_bytes_and_counts, (4, 40)
    )
    assert (small_counts, large_counts) == ([80_000], [800_000])
    assert large_peak < 1.2 * small_peak


def test_panel_sums_are_identical_across_thread_counts():
    rng, n_pieces, rows = np.random.default_rng(0), 9, []
    for piece_id in range(n_pieces):
        users, movies, scores = rng.integers(1, [[200], [300], [6]], (3, 3_000))
        ratings = {
            "user_id": users + 200 * piece_id,
            "movie_id": movies,
            "rating": scores * 1.0,
        }
        batch = pa.record_batch(ratings | {"home": np.full_like(users, piece_id)})
        rows += next(pieces.partition_ratings([batch], n_pieces)).to_pylist()

    def compute_sums(vector_rows: list[dict], **options) -> pa.Table:
        panel_rows = [
            row | {"step": pieces.MOVIE_VECTORS} for row in vector_rows
        ] + rows
        panel = pa.Table.from_pylist(panel_rows, pieces.RATINGS_SCHEMA).sort_by(
            [("step", "ascending")]
        )
        return pa.Table.from_batches(
            pieces.panel_sums(panel.to_batches(), 0.1, "f4", **options)
        )

    initial_sums = compute_sums([{"panel": 0}], seeds=range(12))
    assert initial_sums == compute_sums([{"panel": 0}], seeds=range(12), n_threads=4)
    vectors = pieces.solve_movies(initial_sums, 0.1).to_pylist()[1:]
    assert compute_sums(vectors) == compute_sums(vectors, n_threads=4)


def test_worker_releases_memory_after_panel():
    retained = []

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_vectors(_):
        vectors = [np.ones(8_000) for _ in range(2_000)]
        retained.extend(vectors[::-20])
        yield get_rss_bytes()

    (peak_rss,) = pieces.releasing(allocate_vectors, [])
    assert get_rss_bytes() < peak_rss - 80e6


def test_packed_ratings_are_compact_and_round_trip(monkeypatch):
    monkeypatch.setattr(pieces, "_DEAL_RATINGS", 20_000)
    users, movies = np.divmod(
        np.random.default_rng(0).permutation(600_000)[:60_000], 200
    )
    scores = np.float32(1 + (users + movies) % 5)
    ratings = pa.table(
        {"user_id": users, "movie_id": movies, "rating": scores, "home": users % 6}
    )
    packets = pa.Table.from_batches(pieces.pack_ratings(ratings.to_batches(7_000), 3))
    assert packets.nbytes < 4 * len(ratings)
    piece_ids = np.asarray(packets["panel"]) * 3 + np.asarray(packets["piece"])
    for piece_id in range(6):
        actual = pieces.cut_packets(
            packets.filter(piece_ids == piece_id).to_batches(), 3
        )
        expected = pieces.partition_ratings(
            ratings.filter(users % 6 == piece_id).to_batches(), 3
        )
        assert list(actual) == list(expected)


def test_panel_sums_hold_one_user_vector_copy_per_rating():
    n_pieces, piece_size, rank = 10, 20_000, 32
    rows = [{"panel": 0, "step": pieces.MOVIE_VECTORS}]
    for piece_id in range(n_pieces):
        users = np.arange(piece_size) % 50 + 50 * piece_id
        ones = np.ones(piece_size, np.int64)
        ratings = {
            "home": ones * piece_id,
            "user_id": users,
            "movie_id": ones,
            "rating": ones * 4.0,
        }
        rows += next(
            pieces.partition_ratings([pa.record_batch(ratings)], n_pieces)
        ).to_pylist()
    panel = pa.Table.from_pylist(rows, pieces.RATINGS_SCHEMA).sort_by("step")
    sums = pieces.panel_sums(panel.to_batches(1), 0.1, "float32", seeds=range(rank))
    assert measure_peak_bytes(sums) < 1.8 * n_pieces * piece_size * rank * 4


def test_panel_holds_single_copy_of_movie_vectors():
    vectors = np.random.default_rng(0).normal(size=(40_000, 64)).astype(np.float32)
    rows = [
        pieces._encode_packet(0, piece_id, ids, vectors[ids])
        | {"step": pieces.MOVIE_VECTORS}
        for piece_id, ids in enumerate(np.split(np.arange(len(vectors)), 40))
    ]
    rating = pa.record_batch(
        {"home": [0], "user_id": [7], "movie_id": [39_999], "rating": [4.0]}
    )
    rows += next(pieces.partition_ratings([rating], 1)).to_pylist()[:1]
    panel = pa.Table.from_pylist(rows, pieces.RATINGS_SCHEMA).to_batches(1)
    (solved,), movie_vector = pieces.user_vectors(panel, 0.1), vectors[-1]
    np.testing.assert_allclose(
        solved["features"].values,
        4 * movie_vector / (movie_vector @ movie_vector + 0.1),
        1e-5,
    )
    assert measure_peak_bytes(pieces.user_vectors(panel, 0.1)) < 1.5 * vectors.nbytes


def test_worker_releases_memory_freed_by_threads():
    barrier = threading.Barrier(4, timeout=60)
    statm_path = Path("/proc/self/statm")

    def allocate_buffer(_) -> float:
        buffer = np.ones(3_500_000)
        barrier.wait()
        return buffer[-1]

    pages_before = int(statm_path.read_text().split()[1])
    assert (
        sum(
            pieces.releasing(
                lambda jobs: pieces._parallel_map(allocate_buffer, jobs, 4), range(12)
            )
        )
        == 12
    )
    assert (
        int(statm_path.read_text().split()[1]) - pages_before
    ) * mmap.PAGESIZE < 25e6


def test_sorted_ids_compress_below_one_byte_each_and_round_trip():
    ids = 2**60 + np.random.default_rng(0).integers(1, 100, 5_000).cumsum()
    assert len(pieces._compress_array(ids)) < len(ids)
    arrays = [
        ids,
        ids[::-1],
        ids[:0],
        ids[:1],
        np.array([-(2**63), 2**63 - 1, 2**63 - 1]),
    ]
    decompressed = pieces._decompress_arrays(*map(pieces._compress_array, arrays))
    np.testing.assert_array_equal(decompressed, np.concatenate(arrays))


def test_user_piece_dictionary_encodes_movie_ids():
    rng, n_ratings = np.random.default_rng(0), 60_000
    movies = rng.choice(rng.integers(-(2**63), 2**63 - 1, 3_000), n_ratings)
    ratings = {
        "user_id": np.arange(n_ratings) // 8,
        "movie_id": movies,
        "rating": movies % 5 + 1.0,
    }
    (partitioned,) = pieces.partition_ratings(
        [pa.record_batch(ratings | {"home": 0 * movies})], 1
    )
    assert partitioned["step"][0].as_py() == pieces.BY_USER
    assert partitioned.slice(0, 1).nbytes < 4 * n_ratings
