"""Compute exact token counts, encoding large documents in overlapping chunks."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.llm.documents import map_documents
from reeltally.llm.kernels.arrays import Ragged, make_struct_array
from reeltally.llm.kernels.byte_bpe import ByteBpe
from reeltally.llm.vocabularies import load_byte_bpe

_COUNTS_SCHEMA = "n_bytes bigint, n_tokens bigint, n_chunks bigint, n_widenings bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 16_384,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the exact ``n_tokens`` for each document's full text.

    No special tokens are added, but a special token's string in the text counts as that token.
    Texts longer than `chunk_bytes` are encoded in ``n_chunks`` chunks, and ``n_widenings`` counts
    how often an overlap had to be widened. Chunk and overlap sizes do not affect the token count.
    Null or empty text has zero tokens.
    """
    if not 4 <= overlap_bytes <= chunk_bytes // 2:
        raise ValueError("The overlap must be between 4 bytes and half a chunk")
    bpe = load_byte_bpe(tokenizer_path)
    kernel = partial(
        _count_tokens_kernel,
        bpe=bpe,
        chunk_bytes=chunk_bytes,
        overlap_bytes=overlap_bytes,
    )
    return map_documents(docs, kernel, _COUNTS_SCHEMA)


def _count_tokens_kernel(
    texts: Ragged, bpe: ByteBpe, chunk_bytes: int, overlap_bytes: int
) -> pa.StructArray:
    n_tokens, n_chunks, n_widenings = np.zeros((3, len(texts)), np.int64)
    is_short = texts.lengths <= chunk_bytes
    n_tokens[is_short] = bpe.encode(
        Ragged.of_bytes(texts.to_binary().filter(is_short))
    ).lengths
    n_chunks[is_short] = 1
    for row in np.flatnonzero(~is_short):
        for chunk in bpe.encode_in_chunks(texts[row], chunk_bytes, overlap_bytes):
            n_tokens[row] += len(chunk.ids)
            n_chunks[row] += 1
            n_widenings[row] += chunk.n_widenings
    return make_struct_array(
        n_bytes=texts.lengths,
        n_tokens=n_tokens,
        n_chunks=n_chunks,
        n_widenings=n_widenings,
    )
