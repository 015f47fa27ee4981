"""Word splitting and 64-bit word and n-gram hashing for batches of UTF-8 texts."""

import re
from typing import NamedTuple

import numpy as np

from reeltally.llm.kernels.arrays import Ragged, mix64, concat_ranges

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for `in_byte_class` from a single-byte regex."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = make_byte_class(rb"[^\x20\x09-\x0d]")
UTF8_START_BYTES = make_byte_class(rb"[^\x80-\xbf]")


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that match a `make_byte_class` table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: Ragged, word_bytes: bytes = NON_SPACE) -> WordSpans:
    """Split each text into maximal runs of `word_bytes`."""
    in_word = np.pad(in_byte_class(texts.values, word_bytes), 1)
    before, after = in_word[:-1], in_word[1:]
    is_edge = before != after
    is_edge[texts.offsets] = True
    starts = np.flatnonzero(is_edge & after)
    return WordSpans(
        starts, np.flatnonzero(is_edge & before), np.searchsorted(starts, texts.offsets)
    )


def hash_words(texts: Ragged, words: WordSpans) -> Ragged:
    """Hash each text's words in 8-byte chunks, after lowercasing ASCII letters."""
    padded = texts.values.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(words.starts, words.ends)
    long = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long]
    ends = words.ends[long]
    n_tail = (ends - starts - 1) // 8
    tail_starts = np.repeat(starts, n_tail) + 8 * concat_ranges(
        np.ones_like(n_tail), n_tail
    )
    tail_hashes = hash_chunks(tail_starts, np.repeat(ends, n_tail))
    hashes[long] = mix64(hashes[long]) + np.add.reduceat(
        tail_hashes, np.cumsum(n_tail) - n_tail
    )
    return Ragged(hashes, words.offsets)


def hash_windows(tokens: np.ndarray, offsets: list[int] | range) -> np.ndarray:
    """Hash the tokens at the given `offsets` from each position, ignoring row boundaries."""
    padded = np.pad(tokens, (0, offsets[-1]))
    hashes = np.full(
        len(tokens), sum(1 << offset for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        hashes *= _GOLDEN_RATIO
        hashes += padded[offset : offset + len(tokens)]
    return mix64(hashes)


def window_fits(tokens: Ragged, width: int) -> np.ndarray:
    """Return a mask of the start positions where a `width`-token window stays within its row."""
    fits = np.ones(len(tokens.values), bool)
    n_trailing = np.minimum(tokens.lengths, width - 1)
    fits[concat_ranges(tokens.offsets[1:] - n_trailing, n_trailing)] = False
    return fits


def hash_ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash the token n-grams in each row."""
    hashes = hash_windows(tokens.values, range(n))[window_fits(tokens, n)]
    return Ragged.of_lengths(hashes, np.maximum(tokens.lengths - n + 1, 0))
