"""Language scoring with one bit-sliced Bloom filter of character n-grams per language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reeltally.llm.kernels.arrays import Ragged, make_struct_array
from reeltally.llm.kernels.words import hash_ngrams

UNDETERMINED = "und"

# An n-gram's cell indices come from consecutive bit fields of its 64-bit hash.
N_PROBES = 3
FIELD_BITS = 21


def normalize_letters(texts: Ragged) -> Ragged:
    """Return each text's letters as lowercase code points, with single spaces around words.

    A text with no letters becomes a single space.
    """
    padded = [f" {text.lower()} " for text in texts.to_strings().to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    spaced = Ragged.of_lengths(
        np.where(is_letter, code_points, ord(" ")), list(map(len, padded))
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[spaced.offsets[:-1]] = True
    normalized = spaced.where(keep_mask)
    return Ragged(normalized.values.astype(np.uint64), normalized.offsets)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: bit ``b`` of ``cells[s, c]`` is cell ``c`` of language ``8*s + b``.

    ANDing an n-gram's cells gives a bitmask of the languages that may contain it.
    `false_rates` holds the false-positive rate of each language's filter.
    """

    languages: list[str]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], orders: tuple[int, ...], cells: np.ndarray):
        """Create an instance, estimating false-positive rates from each filter's fill ratio."""
        n_set_bits = [
            np.count_nonzero(cells[i // 8] & 1 << i % 8) for i in range(len(languages))
        ]
        return cls(
            languages,
            orders,
            cells,
            (np.array(n_set_bits) / cells.shape[1]) ** N_PROBES,
        )

    def __call__(self, texts: Ragged) -> pa.StructArray:
        """Predict each text's language, scored by the estimated fraction of matching n-grams."""
        letters = normalize_letters(texts)
        if not self.languages:
            return make_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        n_ngrams, n_hits = 0, 0
        for order in self.orders:
            ngrams = hash_ngrams(letters, order)
            n_ngrams = n_ngrams + ngrams.lengths
            n_hits = n_hits + self._popcounts(ngrams)
        # Correct for false positives: a filter matches all its members plus a fraction of the rest.
        fp_rates = self.false_rates[:, None]
        scores = (n_hits / np.maximum(n_ngrams, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        has_letter = letters.lengths > 1
        lang_indices = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=np.where(has_letter, scores.max(axis=0).clip(0, 1), 0.0),
        )

    def _popcounts(self, ngrams: Ragged) -> np.ndarray:
        """Count the Bloom filter hits for each language and text."""
        hashes = ngrams.values.view(np.int64)
        index_mask = self.cells.shape[1] - 1
        lang_masks = np.full((len(self.cells), len(hashes)), 0xFF, np.uint8)
        for probe in range(N_PROBES):
            lang_masks &= self.cells.take(
                hashes >> FIELD_BITS * probe & index_mask, axis=1
            )
        hits_by_lang = (
            lang_masks[i // 8] >> i % 8 & 1 for i in range(len(self.languages))
        )
        return np.array([ngrams.sums(hits) for hits in hits_by_lang])
