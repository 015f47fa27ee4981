import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.kernels.grammar import compress
from reeltally.llm.kernels.shard_format import Shard, serialize_shard, deserialize_shard
from reeltally.llm.queries import stored_token_stream
from reeltally.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
)
from tests.llm.test_token_counts import library_ids
from tests.support import to_multiset, session_settings

PHRASES = st.tuples(
    st.lists(st.integers(0, 4), min_size=1, max_size=6), st.integers(1, 30)
)


def pack_token_ids(text):
    return np.array([*library_ids(text), 0], "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=8), st.data())
def test_deserialized_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = (
        np.array(
            [value for phrase, n_repeats in phrases for value in phrase * n_repeats]
        )
        * 9001
    )
    serialized = serialize_shard(
        Shard(pa.array([-1]), np.array([len(ids)]), compress(ids))
    )
    grammar = deserialize_shard(serialized).grammar
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_replaces_most_frequent_pair_and_nests_rules():
    grammar = compress(np.array([1, 2, 3, 1, 2, 4] * 64))
    assert grammar.alphabet[[grammar.left[0], grammar.right[0]]].tolist() == [1, 2]
    assert (
        len(grammar.sequence) < 12
        and len(grammar.lengths) < 12
        and grammar.lengths.max() >= 48
    )


def test_rejects_corrupted_shards():
    serialized = serialize_shard(
        Shard(pa.array([1]), np.array([3]), compress(np.array([5, 6, 0])))
    )
    # Simulate corruption by truncating the shard or overwriting a byte.
    for corrupted in (serialized[:-1], serialized[:20] + b"\xff" + serialized[21:]):
        with pytest.raises(ValueError, match="damaged"):
            deserialize_shard(corrupted)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(500 - n, generate_text(n, n)) for n in range(120)]
    output_dir = str(tmp_path)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = write_token_shards(
            create_documents_df(spark, rows), output_dir, shard_tokens=1000
        )
    assert index_df.count() > 2 * len(list(tmp_path.glob("*.tokens"))) > 2
    stored_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    expected = to_multiset((doc_id, pack_token_ids(text)) for doc_id, text in rows)
    assert to_multiset((row.doc_id, row.token_ids) for row in stored_rows) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    stream = b"".join(row.token_ids for row in stored_rows)
    start = len(stream) // 4 - 5003
    stop = len(stream) // 4 - 11
    parts = read_token_range(spark, output_dir, start, stop).orderBy("start").collect()
    assert b"".join(part.token_ids for part in parts) == stream[4 * start : 4 * stop]


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_token_shards(create_documents_df(spark, []), str(tmp_path)).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(create_documents_df(spark, []), str(tmp_path))


def test_token_stream_matches_reference_on_sample_dataset(spark, small_dir):
    rows = sorted(read_dataset_rows(small_dir, "documents", "doc_id", "text"))
    streams = [pack_token_ids(text) for _, text in rows]
    start_offsets = accumulate((len(ids) // 4 for ids in streams), initial=0)
    assert to_multiset(stored_token_stream(spark, small_dir)) == to_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, start_offsets, streams)
    )
