"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns support ASCII literals and classes, ``|``, groups, ``(?i:...)``, ``?``, ``*``, ``+`` and
counted repetition. Glushkov's construction builds an NFA with one state per character class in the
patterns. The subset construction determinizes it, and Moore's algorithm minimizes the result.
"""

import re
from collections import deque
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from reeltally.llm.kernels.words import make_byte_class

# This byte never occurs in UTF-8 and no character class matches it, so it can delimit texts.
SEPARATOR = 0xFF

_TOKEN_PATTERN = re.compile(
    r"\[\^?(?:\\.|[^]\\])+]|\\x..|\\.|\(\?i?:|\{\d+,?\d*}|.", re.DOTALL
)
_UNSUPPORTED_PATTERN = re.compile(r"[?*+^$[]|\{.*|\\[ABZb0-9]")
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}

_LANE_BYTES = 256


class _PatternFragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset = frozenset()
    last: frozenset = frozenset()
    optional: bool = True


@dataclass(frozen=True)
class Dfa:
    """``moves[state, byte]`` is the next state; ``accepts[state]`` has one bit per pattern."""

    moves: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that run speculatively, in lockstep, from the start state. A
        lane that actually begins in another state is then recomputed until its states converge
        with the speculative ones, which usually happens immediately.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        lane_states = np.empty(lanes.shape[::-1], self.moves.dtype)
        current = np.full(len(lanes), self.start, self.moves.dtype)
        for step, column in enumerate(lanes.T.copy()):
            current = lane_states[step] = self.moves.take(current << 8 | column)
        states = lane_states.T.ravel()[: len(data)]

        transitions, data_view, states_view = map(
            memoryview, (self.moves, data, states)
        )
        offset = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            offset = max(offset, lane_start)
            while offset < len(data):
                state = transitions[states_view[offset - 1], data_view[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
                offset += 1
        return states

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest match at `start`, or `start` if there is none."""
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        state = self.start
        end = start
        dead_state = transitions[self.start, SEPARATOR]
        for offset in range(start, stop):
            state = transitions[state, data[offset]]
            if state == dead_state:
                break
            if accepts[state]:
                end = offset + 1
        return end

    def match_starts(self, data: bytes, ends: list[int]) -> list[int]:
        """Return the start offsets of the matches ending at `ends`, in ascending order.

        Requires a DFA built by `compile_reverse_dfa`.
        """
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        starts, offset = [], len(data)
        for end in reversed(ends):
            if end > offset:
                continue
            state, offset = self.start, end
            while offset and (offset == end or state != self.start):
                offset -= 1
                state = transitions[state, data[offset]]
                if accepts[state]:
                    starts.append(offset)
        return starts[::-1]


def compile_search_dfa(patterns: list[str]) -> Dfa:
    """Compile a DFA that accepts where each pattern's shortest match from any offset ends.

    Stopping at the shortest match prevents state explosion from open-ended patterns.
    """
    if len(patterns) > 63:
        raise ValueError("One automaton takes at most 63 patterns")
    nfa = _PositionAutomaton(patterns)
    if any(fragment.optional for fragment in nfa.parts):
        raise ValueError("A pattern must not match the empty text")
    for fragment in nfa.parts:
        for position in fragment.last:
            nfa.follow[position] = set()
    return _minimize_dfa(_determinize(nfa, anywhere=True))


def compile_reverse_dfa(pattern: str) -> Dfa:
    """Compile a DFA that scans right to left and accepts wherever a match starts."""
    return _minimize_dfa(
        _determinize(_PositionAutomaton([pattern], mirrored=True), anywhere=True)
    )


def compile_anchored_dfa(pattern: str) -> Dfa:
    """Compile a DFA that accepts at the end of each match anchored at the first byte."""
    return _minimize_dfa(_determinize(_PositionAutomaton([pattern]), anywhere=False))


class _PositionAutomaton:
    """Glushkov NFA holding the matching `bytes` and the `follow` set of each pattern position."""

    def __init__(self, patterns: list[str], mirrored: bool = False) -> None:
        self.bytes: list[bytes] = []
        self.follow: list[set[int]] = []
        self.parts: list[_PatternFragment] = []
        self._mirrored = mirrored
        self._tables: dict[str, bytes] = {}
        for pattern in patterns:
            tokens = deque(_TOKEN_PATTERN.findall(pattern))
            self.parts.append(self._choice(tokens, ""))
            if tokens or not pattern.isascii():
                raise ValueError(f"The pattern {pattern!r} is unbalanced or not ASCII")

    def _choice(self, tokens: deque, flags: str) -> _PatternFragment:
        fragment = _PatternFragment()
        while tokens and tokens[0] not in ("|", ")"):
            fragment = self._then(fragment, self._repeated(tokens, flags))
        if not tokens or tokens[0] == ")":
            return fragment
        tokens.popleft()
        return _PatternFragment(
            *(
                left | right
                for left, right in zip(fragment, self._choice(tokens, flags))
            )
        )

    def _repeated(self, tokens: deque, flags: str) -> _PatternFragment:
        saved_tokens = tokens.copy()
        copies = [self._atom(tokens, flags)]
        min_count, max_count = _parse_quantifier(tokens)
        copies += [
            self._atom(saved_tokens.copy(), flags)
            for _ in range(1, max_count or min_count)
        ]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:max_count]
        ]
        return reduce(self._then, copies, _PatternFragment())

    def _atom(self, tokens: deque, flags: str) -> _PatternFragment:
        token = tokens.popleft()
        if token.startswith("("):
            fragment = self._choice(tokens, "(?i)" if token == "(?i:" else flags)
            if not tokens:
                raise ValueError("A group of the pattern isn't closed")
            tokens.popleft()
            return fragment
        if _UNSUPPORTED_PATTERN.fullmatch(token):
            raise ValueError(f"{token!r} can't be used here in a pattern")
        if (atom_pattern := flags + token) not in self._tables:
            self._tables[atom_pattern] = (
                make_byte_class(atom_pattern.encode())[:SEPARATOR] + b"\0"
            )
        position = frozenset([len(self.bytes)])
        self.bytes.append(self._tables[atom_pattern])
        self.follow.append(set())
        return _PatternFragment(position, position, optional=False)

    def _then(self, head: _PatternFragment, tail: _PatternFragment) -> _PatternFragment:
        if self._mirrored:
            head, tail = tail, head
        for position in head.last:
            self.follow[position] |= tail.first
        return _PatternFragment(
            head.first | tail.first if head.optional else head.first,
            head.last | tail.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )


def _parse_quantifier(tokens: deque) -> tuple[int, int | None]:
    if tokens and tokens[0] in _QUANTIFIER_BOUNDS:
        return _QUANTIFIER_BOUNDS[tokens.popleft()]
    if tokens and len(tokens[0]) > 1 and tokens[0].startswith("{"):
        bounds = tokens.popleft().strip("{}").split(",")
        return int(bounds[0]), int(bounds[-1]) if bounds[-1] else None
    return 1, 1


def _determinize(nfa: _PositionAutomaton, anywhere: bool) -> Dfa:
    """Convert `nfa` to a DFA using the subset construction.

    Each state holds the set of possible next positions and a bitmask of the patterns just matched.
    """
    byte_positions = [
        frozenset(position for position, table in enumerate(nfa.bytes) if table[byte])
        for byte in range(256)
    ]
    class_ids = {
        positions: i for i, positions in enumerate(dict.fromkeys(byte_positions))
    }
    first = frozenset().union(*(fragment.first for fragment in nfa.parts))
    restart = first if anywhere else frozenset()
    states = [(first, 0)]
    state_ids = {(first, 0): 0}
    transitions = []
    while len(transitions) < len(states):
        expected, row = states[len(transitions)][0], []
        for positions in class_ids:
            active = expected & positions
            matched = sum(
                1 << i for i, fragment in enumerate(nfa.parts) if active & fragment.last
            )
            state = (
                restart.union(*(nfa.follow[position] for position in active)),
                matched,
            )
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            row.append(state_ids[state])
        transitions.append(row)
    by_byte = np.array(transitions)[
        :, [class_ids[positions] for positions in byte_positions]
    ]
    return Dfa(by_byte, np.array([matched for _, matched in states], np.int64), start=0)


def _minimize_dfa(dfa: Dfa) -> Dfa:
    """Minimize `dfa`: group states by accept mask, then refine by transitions until stable."""
    groups, n_groups = dfa.accepts, 0
    while True:
        ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[dfa.moves]])
        groups = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if len(ids) == n_groups:
            _, representatives = np.unique(groups, return_index=True)
            transitions = np.ascontiguousarray(
                groups[dfa.moves[representatives]], np.int32
            )
            return Dfa(
                transitions, dfa.accepts[representatives], int(groups[dfa.start])
            )
        n_groups = len(ids)
