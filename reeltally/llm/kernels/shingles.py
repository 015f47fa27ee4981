"""Shingle sets and similarity join features for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reeltally.llm.kernels.arrays import Ragged, mix64, is_run_start, concat_ranges
from reeltally.llm.kernels.count_tree import N_GROUPS
from reeltally.llm.kernels.words import hash_words, hash_ngrams, split_words


@dataclass(frozen=True)
class JoinSettings:
    """Texts match if their `n_words`-word shingle sets reach `min_percent` Jaccard similarity.

    The other settings tune performance and never affect results. Texts are shingled in batches of
    about `page_bytes`. A search for any match covers about `scout_size` texts at a time, and a
    search for all matches covers about `cell_size`.
    """

    n_words: int = 5
    min_percent: int = 75
    page_bytes: int = 4 << 20
    scout_size: int = 32
    cell_size: int = 4096

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"Shingles need a word, and links a share of 1% to 100%: {self}"
            )


def build_shingle_sets(texts: Ragged, n_words: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    words = hash_words(texts, split_words(texts))
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, n_words), 0)
    padded = Ragged.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
    padded.values[concat_ranges(padded.offsets[:-1], words.lengths)] = words.values
    shingles = hash_ngrams(padded, n_words)
    for row in shingles:
        row.sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def compute_set_features(
    sets: Ragged, levels: np.ndarray, min_percent: int
) -> dict[str, pa.Array]:
    """Compute the `llm.shingle_table` columns from `sets` and per-shingle frequency `levels`."""
    sizes = sets.lengths
    prefix_lengths = np.maximum(
        sets.sums(levels > 0) + (-sizes * min_percent // 100) + 1, 0
    )
    prefix_lengths[sizes == 0] = 0
    keep_mask = (levels > 0) & np.repeat(prefix_lengths > 0, sizes)
    shared = sets.where(keep_mask)
    row_indices = shared.owners()
    rarest_first = np.argsort(row_indices << 8 | levels[keep_mask], kind="stable")
    shared = Ragged(shared.values[rarest_first].view(np.int64), shared.offsets)

    has_prefix = prefix_lengths > 0
    bucket_indices = (np.cumsum(has_prefix) - 1)[
        row_indices
    ] * N_GROUPS + shared.values % N_GROUPS
    counts = np.bincount(bucket_indices, minlength=has_prefix.sum() * N_GROUPS)
    histograms = Ragged.of_lengths(
        np.minimum(counts, 255).astype(np.uint8), has_prefix * N_GROUPS
    )

    mean_levels = (sets.sums(levels) << 16) // np.maximum(sizes, 1)
    tie_breakers = mix64(sets.sums(sets.values.view(np.int64)).view(np.uint64)) >> 32
    return {
        "size": sizes,
        "n_shared": shared.lengths,
        "typicality": mean_levels << 32 | tie_breakers.view(np.int64),
        "shared": shared.to_lists(),
        "prefix": shared.heads(prefix_lengths).to_lists(),
        "counts": histograms.to_binary().cast(pa.binary()),
        "excess": shared.lengths - histograms.sums(histograms.values),
    }
