import os
import random
import struct
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reeltally.llm.kernels.piece_codec import PieceCodec
from reeltally.llm.queries import encoded_documents
from reeltally.llm.sentence_pieces import decode_pieces, encode_pieces
from reeltally.llm.vocabularies import load_piece_codec
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_dataset_rows
from tests.support import to_multiset

REFERENCE_TOKENIZER = SentencePieceProcessor(
    os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
)
CODEC = load_piece_codec()

PARTS = [*" \n\tael-=*1é漢🙂▁", " " * 7, "----", "the", "ing", "<s>", "<0x41>"]
TEXTS = st.lists(st.sampled_from(PARTS) | st.text(max_size=2), max_size=40).map("".join)


def build_unigram_model(pieces):
    """Serialize a unigram model from (text, score, type) pieces, with no normalization rules."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    return b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_bpe_model_matches_reference_tokenizer(texts):
    ids = CODEC.encode(texts)
    assert [row.tolist() for row in ids] == REFERENCE_TOKENIZER.encode(texts)
    assert CODEC.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_best_scoring_segmentation():
    rng = random.Random(0)
    words = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    pieces = [
        (text, -rng.uniform(1, 9), 1) for text in [*"ab▁", *rng.sample(words, 50)]
    ]
    codec = PieceCodec(build_unigram_model(pieces))
    reference_tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model(pieces)
    )
    texts = ["".join(rng.choices("aabb ?", k=rng.randint(0, 30))) for _ in range(300)]
    encoded = codec.encode(texts)
    # Compare sorted IDs because segmentations with the same pieces in a different order tie on score.
    assert [sorted(ids) for ids in encoded] == [
        sorted(ids) for ids in reference_tokenizer.encode(texts)
    ]
    assert codec.decode(encoded) == [
        reference_tokenizer.decode(ids.tolist()) for ids in encoded
    ]


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_unigram_model([("a", -1, 1), ("<tag>", 0, 4)]))


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_pieces(create_documents_df(spark, EDGE_CASE_ROWS))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (
            doc_id,
            len(REFERENCE_TOKENIZER.encode(text)),
            REFERENCE_TOKENIZER.encode(text),
            "▁" not in text,
        )
        for doc_id, text in texts
    ]
    assert to_multiset(decode_pieces(encoded_df)) == to_multiset(
        (doc_id, text.replace("▁", " ")) for doc_id, text in texts
    )
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).isEmpty()


def test_decodes_null_special_and_invalid_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 10**6],
        [lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, piece_ids array<int>"
    )
    texts = [row.text for row in decode_pieces(encoded_df).collect()]
    assert texts == ["", "", "hello", "hello ⁇ ", "hello ⁇ ", "�"]


def test_encoding_matches_reference_on_sample_dataset(spark, small_dir):
    texts = dict(read_dataset_rows(small_dir, "documents", "doc_id", "text"))
    encoded = encoded_documents(spark, small_dir).collect()
    assert all(row.round_trips for row in encoded)
    expected = {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.piece_ids for row in encoded} == expected
