"""Suffix arrays and longest common prefixes (LCP), in linear memory.

The integer `symbols` sequence must end with a unique sentinel.
"""

import numpy as np

from reeltally.llm.kernels.arrays import group_indices_by_key

# Symbol comparison budget per step, shared across all suffix pairs.
_COMPARISONS_PER_STEP = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    tied, keys, depth = np.arange(n), symbols, 1
    while len(tied):
        groups = group_indices_by_key(keys)
        sizes = groups.lengths
        suffix_array[tied] = suffixes = suffix_array[tied[groups.values]]
        rank[suffixes] = np.repeat(tied[groups.offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffix_array[tied]] * n + rank[suffix_array[tied] + depth]
        depth *= 2
    return suffix_array


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes with a common prefix are contiguous in the suffix array. A suffix's longest match is
    therefore with one of its two neighbors, so the result is the larger of those two LCP values.
    """
    suffix_array = build_suffix_array(symbols)
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    lcp_prev = _compute_lcp(symbols, predecessors)
    lcp_next = np.empty_like(lcp_prev)
    lcp_next[predecessors] = lcp_prev
    return np.maximum(lcp_prev, lcp_next)


def _compute_lcp(symbols: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If the same symbol precedes both, the LCP is the previous position's minus one. Comparing the
    rest takes O(n log n) in total (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    positions = np.arange(len(symbols))
    ends = positions.copy()
    is_irreducible = symbols[positions - 1] != symbols[predecessors - 1]
    active = np.flatnonzero(is_irreducible & (symbols == symbols[predecessors]))
    width = 1
    while len(active):
        width = max(1, min(2 * width, _COMPARISONS_PER_STEP // len(active)))
        indices = ends[active, None] + np.arange(width)
        prev_indices = indices + (predecessors[active] - active)[:, None]
        is_mismatch = symbols.take(indices, mode="clip") != symbols.take(
            prev_indices, mode="clip"
        )
        all_match = ~is_mismatch.any(axis=1)
        ends[active] += np.where(all_match, width, is_mismatch.argmax(axis=1))
        active = active[all_match]
    return np.maximum.accumulate(ends) - positions
