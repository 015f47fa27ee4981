"""ALS training that avoids shuffling user vectors, which far outnumber movie vectors.

Users are hash-partitioned into a few large partitions, called panels. Each panel's task receives
the vectors of the movies its users rated, solves the user vectors, and immediately accumulates them
into the movies' normal equations, so only movie vectors and partial sums are shuffled. The task
keeps the panel's vectors in memory and streams its ratings in chunks, called pieces. Large fits
give each panel several cores, each processing one piece at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from reeltally.recommender import pieces
from reeltally.recommender.layout import ID_COLUMNS, RatingBlocks
from reeltally.recommender.model import VECTOR_COLUMNS, AlsSettings
from reeltally.settings import max_rows_per_key

_PACKET_SCHEMA = "panel int, piece int, arrays array<binary>"
_VECTOR_SCHEMA = f"id bigint, {VECTOR_COLUMNS}"
_LOSS_TERMS_SCHEMA = "n_train bigint, squared_errors double, squared_lengths double"
_SORT_COLUMNS = ("panel", "step", "piece", "user_piece")

# Maximum number of ratings in a panel for each vector it is allowed to hold.
_RATINGS_PER_VECTOR = 8

# Number of (movie, panel) partial sums solved per task.
_PIECE_SUMS = 50_000

# Minimum regularisation at which float32 sums have no noticeable effect on the vectors.
_STABLE_REG = 0.01

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Census:
    """The rating count, plus approximate user and movie counts used only for partitioning."""

    n_ratings: int
    n_users: int
    n_movies: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "Census":
        """Compute the counts eagerly in a single pass."""
        return cls(
            *ratings.agg(count("*"), *map(approx_count_distinct, ID_COLUMNS)).first()
        )

    def panel_rows(self, spark: SparkSession) -> int:
        """Return the maximum ratings per panel, allowing `max_rows_per_key` vectors per side."""
        max_vectors = max_rows_per_key(spark)
        if self.n_movies > max_vectors:
            return max_vectors
        return int(
            max_vectors
            * min(self.n_ratings / max(self.n_users, 1), _RATINGS_PER_VECTOR)
        )

    def piece_count(self, n_panels: int) -> int:
        """Return the number of pieces to split the movies, and each panel's users, into."""
        n_sums = min(self.n_ratings, self.n_movies * n_panels)
        return 1 + max(
            self.n_ratings // (n_panels * pieces.PIECE_RATINGS), n_sums // _PIECE_SUMS
        )


@dataclass(frozen=True)
class RatingPanels:
    """Cached ratings partitioned by ``panel``. Movies are solved in `n_pieces` pieces."""

    rows: DataFrame
    n_panels: int
    n_pieces: int
    n_threads: int = 1

    def first_sums(self, settings: AlsSettings) -> DataFrame:
        """Compute per-movie partial sums from user vectors initialised as in `init_block_vectors`."""
        hashes = [xxhash64(lit(settings.seed), lit(i)) for i in range(settings.rank)]
        seeds = self.rows.sparkSession.range(1, numPartitions=1).select(hashes).first()
        return self._summed(self.rows, settings, tuple(seeds))

    def next_sums(self, solved_movies: DataFrame, settings: AlsSettings) -> DataFrame:
        """Compute per-movie partial sums from the `user_vectors`, which stay local to each task."""
        return self._summed(self._after_vectors(self.rows, solved_movies), settings)

    def block_sums(
        self, by_movie: RatingBlocks, users: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Compute per-movie partial sums for non-panel ratings, given `users` vectors by ``block``."""
        compute_sums = partial(
            pieces.block_sums, n_pieces=self.n_pieces, dtype=self._dtype(settings)
        )
        return by_movie.meet(users).applyInArrow(compute_sums, _PACKET_SCHEMA)

    def solve_movies(self, partial_sums: DataFrame, reg: float) -> DataFrame:
        """Solve movie vectors from `partial_sums`, in the packed format the other methods expect."""

        def solve(packets: pa.Table) -> pa.Table:
            return pieces.solve_movies(packets, reg)

        by_piece = partial_sums.repartitionById(self.n_pieces, "piece").groupBy("piece")
        return by_piece.applyInArrow(solve, _PACKET_SCHEMA)

    def movie_vectors(self, solved_movies: DataFrame) -> DataFrame:
        """Unpack `solved_movies` into one row per movie ``id``."""
        output_packets = solved_movies.where(col("panel") == pieces.NO_PANEL)
        return output_packets.mapInArrow(pieces.movie_vectors, _VECTOR_SCHEMA)

    def user_vectors(self, solved_movies: DataFrame, reg: float) -> DataFrame:
        """Solve the user vectors given `solved_movies`, returning one row per user ``id``."""
        return self._over_users(
            solved_movies, partial(pieces.user_vectors, reg=reg), _VECTOR_SCHEMA
        )

    def misfits(self, solved_movies: DataFrame, reg: float) -> DataFrame:
        """Compute partial loss terms, scoring each panel's ratings locally with its `user_vectors`."""
        return self._over_users(
            solved_movies, partial(pieces.user_misfits, reg=reg), _LOSS_TERMS_SCHEMA
        )

    def _over_users(
        self, solved_movies: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        rows = self._after_vectors(
            self.rows.where(col("step") < pieces.BY_MOVIE), solved_movies
        )
        return self._mapped(rows, kernel, schema)

    def _mapped(self, rows: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        threaded_kernel = partial(kernel, n_threads=self.n_threads)
        return rows.mapInArrow(partial(pieces.releasing, threaded_kernel), schema)

    def _summed(
        self, rows: DataFrame, settings: AlsSettings, seeds: tuple = ()
    ) -> DataFrame:
        dtype = self._dtype(settings)
        compute_sums = partial(
            pieces.panel_sums, reg=settings.reg, dtype=dtype, seeds=seeds
        )
        return self._mapped(rows, compute_sums, _PACKET_SCHEMA)

    def _dtype(self, settings: AlsSettings) -> str:
        """Choose the shuffle dtype. Sums accumulate in float64; large fits may shuffle float32."""
        is_large = self.n_panels > 1 and (self.n_pieces > 1 or self.n_threads > 1)
        return "float32" if is_large and settings.reg >= _STABLE_REG else "float64"

    def _after_vectors(self, rows: DataFrame, solved_movies: DataFrame) -> DataFrame:
        """Prepend each panel's movie vectors to its `rows`. The cache is already in this order."""
        packets = solved_movies.where(col("panel") != pieces.NO_PANEL).select(
            "panel", "arrays"
        )
        packets = packets.toDF("target", "vectors").repartitionById(
            self.n_panels, "target"
        )
        join_condition = (col("panel") == col("target")) & (
            col("step") == pieces.MOVIE_VECTORS
        )
        joined = rows.join(packets.hint("shuffle_hash"), join_condition, "left")
        arrays = coalesce("vectors", "arrays").alias("arrays")
        return joined.select(*_SORT_COLUMNS, arrays).sortWithinPartitions(
            *_SORT_COLUMNS
        )


@contextmanager
def in_panels(
    ratings: DataFrame, n_panels: int, n_pieces: int, n_threads: int = 1
) -> Iterator[RatingPanels]:
    """Yield `RatingPanels` for `ratings`, which must not contain hot users.

    Panels lost to executor failure are recomputed. Sets a smaller Arrow batch size unless the
    session already configures one, since Spark's default would pass a task dozens of pieces at once.
    """
    spark = ratings.sparkSession
    n_buckets = n_panels * n_pieces
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    bucketed = ratings.withColumn("home", pmod(F.hash("user_id"), n_buckets))
    pack_ratings, split_packets = (
        partial(pieces.releasing, partial(kernel, n_pieces=n_pieces))
        for kernel in (pieces.pack_ratings, pieces.cut_packets)
    )
    bucket_id = col("panel") * n_pieces + col("piece")
    packets = bucketed.mapInArrow(pack_ratings, _PACKET_SCHEMA).repartitionById(
        n_buckets, bucket_id
    )
    vector_placeholders = spark.range(n_panels, numPartitions=1).select(
        col("id").cast("int").alias("panel"), lit(pieces.MOVIE_VECTORS).alias("step")
    )
    rows = packets.mapInArrow(
        split_packets, f"step int, user_piece int, {_PACKET_SCHEMA}"
    )
    # Make the plan unique: identical plans share a cache, which another fit could unpersist.
    rows = rows.where(lit(uuid.uuid4().hex).isNotNull())
    rows = rows.unionByName(vector_placeholders, allowMissingColumns=True)
    rows = rows.repartitionById(n_panels, "panel").sortWithinPartitions(*_SORT_COLUMNS)
    try:
        # The planner only sees a cached table's partitioning once the cache is materialised.
        rows.persist().count()
        yield RatingPanels(rows, n_panels, n_pieces, n_threads)
    finally:
        rows.unpersist()
