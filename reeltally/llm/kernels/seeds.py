"""Spaced seeds: hashes of token windows with fixed positions masked out."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.kernels.arrays import Ragged, make_struct_array
from reeltally.llm.kernels.words import (
    make_byte_class,
    hash_words,
    split_words,
    window_fits,
    hash_windows,
)

# Bits set per seed in one 64-bit word of the Bloom filter. Each is indexed by six bits of the seed.
FILTER_PROBES = 4

_TOKEN_BYTES = make_byte_class(rb"[0-9A-Za-z\x80-\xff]")

# Matches non-ASCII characters that are either standalone tokens or token separators.
_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class SeedScheme:
    """Masks for matching `window` consecutive tokens with up to `max_substitutions` mismatches.

    Each mask hashes the positions marked 1. The masks must be lossless: for any placement of the
    substitutions, at least one mask must fit in the window with all its 1s on matching tokens.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "1101110011", "11010010111")

    def __post_init__(self) -> None:
        if self.context > 62:
            raise ValueError(
                f"A window of {self.window} tokens is too wide for these masks"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.picks
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks would miss substitutions at positions {substituted}"
                )

    @property
    def picks(self) -> list[list[int]]:
        """The token offsets hashed by each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed in a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.picks)

    @property
    def context(self) -> int:
        """The number of tokens needed to cover every window that contains a seed."""
        return self.lead + self.window


def find_seeds(
    texts: Ragged, scheme: SeedScheme, bloom: np.ndarray | None
) -> pa.StructArray:
    """Return each text's ``n_tokens`` and ``seeds``, keeping only hits in `bloom` if it is given.

    Each seed includes its token ``position`` and its ``context``: the surrounding tokens as odd
    32-bit hashes, zero-padded past either end of the text.
    """
    tokens = _tokenize(texts)
    positions, seeds = [], []
    for offsets in scheme.picks:
        hashes = hash_windows(tokens.values, offsets)
        fits = window_fits(tokens, offsets[-1] + 1)
        hits = (
            np.flatnonzero(fits)
            if bloom is None
            else _probe_bloom_filter(hashes, fits, bloom)
        )
        positions.append(hits)
        seeds.append(hashes[hits].view(np.int64))
    order = np.argsort(np.concatenate(positions))
    positions = np.concatenate(positions)[order]
    seeds = np.concatenate(seeds)[order]

    positions_by_text = Ragged(positions, np.searchsorted(positions, tokens.offsets))
    row_indices = positions_by_text.owners()
    starts = tokens.offsets[row_indices]
    stops = tokens.offsets[row_indices + 1]
    context_indices = positions[:, None] + np.arange(-scheme.lead, scheme.window)
    context = (tokens.values.astype(np.int32) | 1).take(context_indices, mode="clip")
    context[
        (context_indices < starts[:, None]) | (context_indices >= stops[:, None])
    ] = 0
    contexts = Ragged.of_lengths(
        context.ravel(), np.full(len(positions), scheme.context)
    )
    hits = make_struct_array(
        seed=seeds, position=positions - starts, context=contexts.to_lists()
    )
    return make_struct_array(
        n_tokens=tokens.lengths, seeds=positions_by_text.to_lists(hits)
    )


def _tokenize(texts: Ragged) -> Ragged:
    folded = pa.array(
        [text.casefold() for text in texts.to_strings().to_pylist()], "large_string"
    )
    spaced = Ragged.of_bytes(
        pc.replace_substring_regex(folded, _CJK_OR_SEPARATOR_PATTERN, r" \1 ")
    )
    return hash_words(spaced, split_words(spaced, _TOKEN_BYTES))


def _probe_bloom_filter(
    hashes: np.ndarray, fits: np.ndarray, bloom: np.ndarray
) -> np.ndarray:
    words = bloom[(hashes >> 32).view(np.int64) & len(bloom) - 1]
    positions = np.flatnonzero(fits & (words != 0))
    for probe in range(FILTER_PROBES):
        bit_indices = hashes[positions] >> 6 * probe & 63
        positions = positions[words[positions] >> bit_indices & 1 == 1]
    return positions
