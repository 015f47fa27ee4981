"""Quality rules that reject short or repetitive documents.

A suffix array over each document's words finds maximal repeats of any length and at any distance.
Words are split on ASCII whitespace and compared exactly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltally.llm.documents import map_documents
from reeltally.llm.kernels.arrays import Ragged, is_run_start, make_struct_array
from reeltally.llm.kernels.suffix_array import find_longest_repeats
from reeltally.llm.kernels.words import (
    NON_SPACE,
    make_byte_class,
    in_byte_class,
    split_words,
)

_WORD_CHAR_START_BYTES = make_byte_class(rb"[^\x20\x09-\x0d\x80-\xbf]")
_SYMBOL_BYTES = make_byte_class(rb"[#*$%&|<>]")
_NON_NEWLINE_BYTES = make_byte_class(rb"[^\n]")

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start bigint, end bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. Lengths are in words, and percentages are of the document's word count.

    The base rules require `min_words` and cap the percentage of words in repeated phrases of length
    `phrase_words`. The other rules cap the percentage in repeats of at least `passage_words`, and
    the length of the longest repeat.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_percent: int = 30
    max_repeat_words: int = 200


DEFAULT_RULES = RepetitionRules()


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute repetition metrics and evaluate `rules` for each document. Return ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_covered_words``: words in repeated phrases and repeated passages,
      respectively. All occurrences count, including the first and any that overlap;
    - ``longest_repeat`` in words, and ``repeat_spans``, the union of the repeated passages as
      half-open ranges of word positions;
    - ``base_failed``, and ``kept``, which is true if all rules pass. Thresholds are inclusive.

    A text with no words has all-zero metrics and fails the base rules.
    """
    metrics = map_documents(
        docs, partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    within_limits = (
        100 * col("n_covered_words") <= rules.max_covered_percent * n_words
    ) & (col("longest_repeat") <= rules.max_repeat_words)
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: Ragged, rules: RepetitionRules) -> pa.StructArray:
    words, _ = _assign_run_ids(texts, NON_SPACE)
    # Append a unique sentinel to each text so repeats cannot cross document boundaries.
    symbols = np.insert(
        words.values + len(texts), words.offsets[1:], np.arange(len(texts))
    )
    repeats = Ragged.of_lengths(find_longest_repeats(symbols), words.lengths + 1)
    in_passage = _repeat_coverage_mask(repeats.values, rules.passage_words)
    return make_struct_array(
        n_words=words.lengths,
        word_chars=texts.sums(in_byte_class(texts.values, _WORD_CHAR_START_BYTES)),
        n_symbols=texts.sums(in_byte_class(texts.values, _SYMBOL_BYTES)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=repeats.sums(
            _repeat_coverage_mask(repeats.values, rules.phrase_words)
        ),
        n_covered_words=repeats.sums(in_passage),
        longest_repeat=np.maximum.reduceat(repeats.values, repeats.offsets[:-1]),
        repeat_spans=_mask_to_spans(Ragged(in_passage, repeats.offsets)),
    )


def _assign_run_ids(texts: Ragged, byte_class: bytes) -> tuple[Ragged, Ragged]:
    """Dictionary-encode runs of `byte_class`, returning their ids (scoped per text) and bytes."""
    runs = split_words(texts, byte_class)
    data = texts.values[in_byte_class(texts.values, byte_class)]
    run_bytes = Ragged.of_lengths(data, runs.ends - runs.starts)
    encoded = run_bytes.to_binary().dictionary_encode()
    codes = Ragged(encoded.indices.to_numpy(), runs.offsets)
    return (
        Ragged(codes.owners() * len(encoded.dictionary) + codes.values, runs.offsets),
        run_bytes,
    )


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    line_ids, line_bytes = _assign_run_ids(texts, _NON_NEWLINE_BYTES)
    line_ids = line_ids.where(
        line_bytes.sums(in_byte_class(line_bytes.values, NON_SPACE)) > 0
    )
    return line_ids.sums(~is_run_start(np.sort(line_ids.values)))


def _repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least `min_length`."""
    indices = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, indices + lengths, 0))
        > indices
    )


def _mask_to_spans(mask: Ragged) -> pa.ListArray:
    """Convert each row's runs of True to half-open spans. Every row must end in False."""
    starts, ends = np.flatnonzero(np.diff(mask.values, prepend=False)).reshape(-1, 2).T
    spans = Ragged(starts, np.searchsorted(starts, mask.offsets))
    row_offsets = mask.offsets[spans.owners()]
    return spans.to_lists(
        make_struct_array(start=starts - row_offsets, end=ends - row_offsets)
    )
