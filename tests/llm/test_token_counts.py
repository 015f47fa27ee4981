import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm.queries import document_token_counts
from reeltally.llm.token_counts import count_tokens
from reeltally.llm.vocabularies import load_byte_bpe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
    texts_to_ragged,
)
from tests.support import to_multiset

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json")
)
BPE = load_byte_bpe()

PARTS = [*" \n\t\r\x1c\x85\xa0 　'stA1.|<>é漢🙂", "  ", "'ll", "the", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(st.sampled_from(PARTS) | st.text(max_size=2), max_size=60).map(
    "".join
)


def library_ids(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS, st.integers(4, 8), st.integers(0, 9))
def test_chunked_encoding_matches_full_text_encoding(text, overlap, extra_bytes):
    chunks = BPE.encode_in_chunks(
        texts_to_ragged([text])[0], 2 * overlap + extra_bytes, overlap
    )
    assert np.concatenate([chunk.ids for chunk in chunks]).tolist() == library_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_batched_texts_are_encoded_independently(texts):
    assert [ids.tolist() for ids in BPE.encode(texts_to_ragged(texts))] == list(
        map(library_ids, texts)
    )


def test_encoding_matches_reference_for_european_characters():
    texts = [f"x{chr(code_point)} {chr(code_point)}s" for code_point in range(0x500)]
    assert [ids.tolist() for ids in BPE.encode(texts_to_ragged(texts))] == list(
        map(library_ids, texts)
    )


def test_overlaps_widen_only_where_no_boundary_is_stable(spark):
    rows = [
        (1, generate_text(400, 1)),
        (2, f"{generate_text(100, 2)} {'xy' * 900} {generate_text(100, 3)}"),
    ]
    plain_row, long_word_row = count_tokens(
        create_documents_df(spark, rows), None, 256, 32
    ).collect()
    assert [plain_row.n_tokens, long_word_row.n_tokens] == [
        len(library_ids(text)) for _, text in rows
    ]
    assert plain_row.n_chunks > 10 and plain_row.n_widenings == 0
    assert long_word_row.n_chunks > 2 and long_word_row.n_widenings > 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_edge_case_rows_and_empty_input(spark, name):
    path = os.path.join(TOKENIZER_DIR, name)
    reference_tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(create_documents_df(spark, EDGE_CASE_ROWS), path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text, reference_tokenizer)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()


def test_token_counts_match_reference_on_sample_dataset(spark, medium_dir):
    rows = read_dataset_rows(medium_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    ]
    counts_df = document_token_counts(spark, medium_dir).drop("n_chunks", "n_widenings")
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 512) for row in expected_counts
    )
