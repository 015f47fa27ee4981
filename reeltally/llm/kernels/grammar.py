"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, DCC 1999).

The original algorithm replaces only the most frequent pair per pass. To reduce the number of
passes, this variant replaces every frequent pair wherever it outranks both overlapping pairs.
"""

from typing import NamedTuple

import numpy as np

from reeltally.llm.kernels.arrays import (
    group_indices_by_key,
    is_run_start,
    concat_ranges,
)

# A rule costs three integers to store and saves one per use.
_MIN_PAIR_COUNT = 4

# Stop after the first pass that shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """A compressed `sequence`. Symbols below ``len(alphabet)`` are terminals indexing `alphabet`.

    Symbol ``len(alphabet) + r`` is a nonterminal that produces ``left[r]`` and ``right[r]``, and
    expands to ``lengths[r]`` token ids.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        n_terminals = len(self.alphabet)
        sizes = np.append(np.ones(n_terminals, np.int64), self.lengths)
        ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence
        offsets = np.cumsum(sizes[symbols]) - sizes[symbols] - start
        while len(symbols):
            # Offsets stay sorted, so the symbols that overlap the range are contiguous.
            first, end = np.searchsorted(offsets, [0, len(ids)])
            if first and offsets[first - 1] + sizes[symbols[first - 1]] > 0:
                first -= 1
            symbols = symbols[first:end]
            offsets = offsets[first:end]
            is_terminal = symbols < n_terminals
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[offsets[terminals]] = self.alphabet[symbols[terminals]]
            rules = symbols[nonterminals] - n_terminals
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.column_stack([left, self.right[rules]]).ravel()
            offsets = np.column_stack([offsets, offsets + sizes[left]]).ravel()
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that expands to `ids`."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used) - 1)[ids]
    sizes = np.ones(len(alphabet), np.int64)
    left = right = np.empty(0, np.int64)
    while len(sequence) >= 2 * _MIN_PAIR_COUNT:
        positions, rules, rule_positions = _choose_pairs(sequence, len(sizes))
        new_left = sequence[rule_positions]
        new_right = sequence[rule_positions + 1]
        sequence[positions] = len(sizes) + rules
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        sizes = np.append(sizes, sizes[new_left] + sizes[new_right])
        if len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(alphabet, left, right, sizes[len(alphabet) :], sequence)


def _choose_pairs(sequence: np.ndarray, n_symbols: int) -> tuple[np.ndarray, ...]:
    """Return this pass's replacement positions, their rule indices, and one position per rule."""
    pairs = group_indices_by_key(sequence[:-1] * n_symbols + sequence[1:])
    frequent = np.flatnonzero(pairs.lengths >= _MIN_PAIR_COUNT)
    counts = pairs.lengths[frequent]
    positions = pairs.values[concat_ranges(pairs.offsets[frequent], counts)]

    # Break ties by hash so that replacements are spread across the whole of a long repeat.
    priority = np.zeros(len(sequence) + 1, np.int64)
    priority[1:][positions] = np.repeat(
        counts << 32 | frequent * 2_654_435_761 % 2**32, counts
    )
    pair_priority = priority[1:-1]
    is_selected = (pair_priority >= priority[:-2]) & (pair_priority >= priority[2:])
    # Pairs overlap within a run of identical symbols, so only every other one can be replaced.
    repeats = np.flatnonzero(sequence[:-1] == sequence[1:])
    run_starts = np.maximum.accumulate(
        repeats * is_run_start(repeats - np.arange(len(repeats)))
    )
    is_selected[repeats[(repeats - run_starts) % 2 == 1]] = False

    positions = positions[selected := np.flatnonzero(is_selected[positions])]
    starts = np.searchsorted(selected, np.cumsum(counts) - counts)
    n_uses = np.diff(starts, append=len(selected))
    starts = starts[n_uses >= _MIN_PAIR_COUNT]
    n_uses = n_uses[n_uses >= _MIN_PAIR_COUNT]
    return (
        positions[concat_ranges(starts, n_uses)],
        np.repeat(np.arange(len(starts)), n_uses),
        positions[starts],
    )
