"""Tests that lookup joins match a plain join while spreading hot keys across tasks."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from reeltally.operators.components import find_connected_components
from reeltally.operators.joins import (
    HotKeys,
    HotKeyCache,
    join_lookup,
    prefilter_lookup,
)
from reeltally.session import session_settings
from reeltally.settings import MAX_ROWS_PER_KEY
from tests.support import to_multiset, get_executed_plan, create_df


@pytest.fixture
def rows(spark):
    keys = [7] * 300 + [None] * 200 + [9] * 100 + list(range(100, 400))
    return create_df(spark, "key bigint, row_no int", zip(keys, range(len(keys))))


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, "key bigint, label string", [(7, "hot"), (100, "rare"), (None, "none")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, lookup, how, either_scale):
    assert to_multiset(join_lookup(rows, lookup, ["key"], how)) == to_multiset(
        rows.join(lookup, "key", how)
    )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(rows, lookup, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        join_lookup(rows, lookup.withColumn("key", col("key").cast("int")), ["key"])


def test_lookup_is_broadcast_only_within_threshold(spark, rows, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(join_lookup(rows, lookup, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_executed_plan(join_lookup(rows, lookup, ["key"]))


def test_duplicate_hot_key_rows_are_spread_across_shards(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(300_000, numPartitions=100).select(key)
    with session_settings(spark, {MAX_ROWS_PER_KEY: "10000"}):
        hot_keys = HotKeys.of(skewed_df, ["key"])
    shards = (
        hot_keys.split(skewed_df)
        .where(hot_keys.is_split())
        .groupBy(*hot_keys.columns)
        .count()
        .toPandas()
    )
    assert set(shards.key) == {-1} and shards["count"].sum() == 100_000
    assert shards["count"].max() <= 20_000


def test_large_lookup_is_prefiltered_without_shuffle(spark):
    large_df = spark.range(2_000_000)
    filtered_df = prefilter_lookup(
        large_df, create_df(spark, "id bigint", [(5,), (5,), (None,), (-1,)]), "id"
    )
    assert to_multiset(filtered_df) == to_multiset([(5,)])
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert prefilter_lookup(large_df, large_df, "id") is large_df


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_is_prefiltered_when_keys_exceed_broadcast_threshold(spark, key_type):
    large_df = spark.range(-100_000, 100_000)
    keys_df = spark.range(-5_000, 5_000).selectExpr(
        f"{key_type}(nullif(7 * id, 0)) AS id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        filtered_df = prefilter_lookup(large_df, keys_df, "id")
        assert to_multiset(keys_df.join(filtered_df, "id")) == to_multiset(
            keys_df.dropna()
        )
        assert filtered_df.count() < 30_000


def test_connected_components_handle_long_chains_and_large_stars(spark, as_if_large):
    chain = [n * 37 % 101 for n in range(1, 101)]
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, -n) for n in range(1, 90)),
        (500, 500),
    ]
    roots = dict(
        find_connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2)
        ).collect()
    )
    star_roots = dict.fromkeys([2**63 - 1, *range(-88, 0)], -89)
    assert roots == dict.fromkeys(range(2, 101), 1) | star_roots


def test_joins_sharing_hot_key_cache_count_keys_once(rows, lookup, as_if_large):
    with patch.object(HotKeys, "of", wraps=HotKeys.of) as hot_keys_spy:
        cache = HotKeyCache(rows)
        for how in ("inner", "left"):
            joined_df = join_lookup(rows, lookup, ["key"], how, cache)
            assert to_multiset(joined_df) == to_multiset(rows.join(lookup, "key", how))
    assert hot_keys_spy.call_count == 1
