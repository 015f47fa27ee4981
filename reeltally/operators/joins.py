"""Skew-tolerant joins using broadcasting and key salting.

Adaptive query execution (AQE) is not enough on its own: it doesn't split a skewed partition when
the other side is an aggregate on the join key, which is what most lookups here are.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from reeltally.settings import max_rows_per_key

# Caps the broadcast table of hot keys, which stores two integers per key. A key beyond the cap is
# joined unsalted, and accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 500_000

# Rows sampled per full shard to estimate key counts, which gives an error of about 5%.
_PROBES_PER_SHARD = 400

# Broadcast size of one bitmap word: its index plus its 64 bits.
_WORD_BYTES = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of shards (salt buckets) for each.

    Shards only affect partitioning, so an inaccurate estimate never drops rows.
    """

    keys: tuple[str, ...]
    shard_counts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_weight: int = 1) -> "HotKeys":
        """Eagerly detect hot keys by sampling the key columns in one pass with a minimal shuffle.

        A wide row, such as one with text or a long array, counts as `row_weight` regular rows.
        """
        spark = df.sparkSession
        rows_per_shard = math.ceil(max_rows_per_key(spark) / row_weight)
        n_samples = min(rows_per_shard, _PROBES_PER_SHARD)
        hashes = df.select(xxhash64(*keys).alias("key_hash"))
        counts = (
            hashes.sample(n_samples / rows_per_shard, seed=0)
            .groupBy("key_hash")
            .count()
        )
        top_keys = (
            counts.where(col("count") > n_samples)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        shard_counts = top_keys.select(
            "key_hash", ceil(col("count") / n_samples).alias("n_shards")
        )
        arrow_table = shard_counts.toArrow()
        return cls(
            tuple(keys),
            spark.createDataFrame(arrow_table) if arrow_table.num_rows else None,
        )

    @property
    def columns(self) -> list[str]:
        """The columns to join, group or partition by after `split` or `repeat`."""
        return [*self.keys] if self.shard_counts is None else [*self.keys, self._shard]

    def split(self, df: DataFrame) -> DataFrame:
        """Salt `df`, spreading each hot key's rows across its shards. Other rows go to shard 0.

        The hash includes the input partition id so that even exact duplicates are spread. Unlike
        a random salt, it is deterministic when a task is retried with its rows in another order.
        """
        salt = pmod(xxhash64(spark_partition_id(), *df.columns), "n_shards")
        return self._with_shard(df, coalesce(salt + 1, lit(0)))

    def is_split(self) -> Column:
        """Return whether a row salted by `split` belongs to a hot key."""
        shard = lit(0) if self.shard_counts is None else col(self._shard)
        return (shard > 0).alias("is_split")

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of `lookup` once per shard of its key."""
        shards = coalesce(sequence(lit(1), "n_shards"), lit([0]))
        return self._with_shard(lookup, explode(shards))

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Perform a salted join of `df` to a `lookup` that has one row per key."""
        return (
            self.split(df)
            .join(self.repeat(lookup), self.columns, how)
            .drop(self._shard)
        )

    @property
    def _shard(self) -> str:
        return "_".join([*self.keys, "shard"])

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        if self.shard_counts is None:
            return df
        hashed = df.withColumn("key_hash", xxhash64(*self.keys))
        with_shard_counts = hashed.join(
            broadcast(self.shard_counts), "key_hash", "left"
        )
        return with_shard_counts.select(*df.columns, shard.alias(self._shard))


class HotKeyCache:
    """Lazily computes and caches the `HotKeys` of a table that is joined many times."""

    def __init__(self, df: DataFrame) -> None:
        self.hot_keys = cache(partial(HotKeys.of, df))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | HotKeyCache | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Join `df` to a `lookup` that has one row per join key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, with each hot key's rows salted into shards and its lookup row replicated per shard.

    `how` must be an inner or left-sided join type. `key_source` is either a DataFrame that is
    cheaper than `df` to scan for hot keys, such as the input of an earlier join, or a `HotKeyCache`
    shared by several joins. See `HotKeys.of` for `row_weight`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be joined as {how!r}")
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in join_keys):
        raise TypeError(
            f"The keys {list(join_keys)} must have the same types on both sides"
        )
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    if not isinstance(key_source, HotKeyCache):
        key_source = HotKeyCache(df if key_source is None else key_source)
    return key_source.hot_keys(tuple(join_keys), row_weight).join(df, lookup, how)


def join_users_and_movies(
    df: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    how: str = "inner",
    hot_key_cache: HotKeyCache | None = None,
) -> DataFrame:
    """Join `df` to the `users` lookup on ``user_id`` and the `movies` lookup on ``movie_id``."""
    hot_key_cache = hot_key_cache or HotKeyCache(df)
    with_movies = join_lookup(df, movies, ["movie_id"], how, hot_key_cache)
    return join_lookup(with_movies, users, ["user_id"], how, hot_key_cache)


def prefilter_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large `lookup` to the keys in `df` to reduce the shuffle in a later join.

    If the keys are too large to broadcast, a bitmap of their hashes (a single-hash Bloom filter) is
    broadcast instead, which allows false positives but no false negatives. A lookup that is
    broadcastable, or no larger than the keys, is returned unchanged.
    """
    distinct_keys = df.select(key).distinct()
    n_words = _get_broadcast_threshold(df) // _WORD_BYTES
    if fits_broadcast(lookup):
        return lookup
    if fits_broadcast(distinct_keys):
        return lookup.join(broadcast(distinct_keys), key, "left_semi")
    if n_words < 1 or _estimate_size_bytes(lookup) <= _estimate_size_bytes(
        distinct_keys
    ):
        return lookup
    bit_index = pmod(
        xxhash64(col(key).try_cast(lookup.schema[key].dataType)), 64 * n_words
    )
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    is_bit_set = (bitmap["word"] == word_index) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    return lookup.join(broadcast(bitmap), is_bit_set, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Estimates come from file sizes and ignore filters, so `materialize` a selective result first.
    """
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
