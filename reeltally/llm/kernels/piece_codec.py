"""SentencePiece encoding using a Viterbi search over Aho-Corasick matches.

The automaton scans a text once. At each position its output links yield every piece that ends
there, and each match is used to update that position's best score.

For unigram models, a transition is scored by the piece's log probability. BPE scores are merge
priorities and are not additive. However, a piece sequence is the BPE encoding of a text if and only
if BPE leaves every adjacent pair unchanged. BPE transitions therefore cost zero for valid pairs and
are disallowed otherwise, so the same search reproduces the ids that the model was trained with.
"""

import math
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reeltally.llm.kernels.arrays import Ragged, is_run_start
from reeltally.llm.kernels.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    parse_model,
)
from reeltally.llm.kernels.segments import SegmentCache, find_segment_boundaries

# SentencePiece markers for a space within a piece and for an unknown piece in decoded text.
_SPACE_MARK = "▁"
_UNKNOWN_MARK = " ⁇ "

_MAX_CACHED_PAIRS = 300_000


class PieceCodec:
    """Encoder and decoder for one model. Uses the SentencePiece library only to normalize text."""

    def __init__(self, model_bytes: bytes) -> None:
        pieces, self._by_merges, self._adds_leading_space = parse_model(model_bytes)
        self._normalizer = SentencePieceProcessor(model_proto=model_bytes)
        self._surfaces = pa.array(map(_get_surface_bytes, pieces), pa.large_binary())
        self._unknown_id = [piece.kind for piece in pieces].index(UNKNOWN)
        self._byte_ids = {
            _get_surface_bytes(p)[0]: i for i, p in enumerate(pieces) if p.kind == BYTE
        }
        self._ids = {
            piece.text.replace(_SPACE_MARK, " "): i
            for i, piece in enumerate(pieces)
            if piece.kind == NORMAL
        }
        self._scores = {text: pieces[i].score for text, i in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        for text, score in self._scores.items():
            self._automaton.add_word(
                text, (text, len(text), 0.0 if self._by_merges else score)
            )
        self._automaton.make_automaton()

        # The search can restart at any character boundary whose byte pair occurs in no piece.
        self._unspanned = np.ones((256, 256), bool)
        self._unspanned[:, 0x80:0xC0] = False
        for pair in {pair for text in self._ids for pair in pairwise(text.encode())}:
            self._unspanned[pair] = False
        self._segments = SegmentCache()
        self._neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, texts: list[str]) -> Ragged:
        """Encode each text as token ids."""
        normalized = (
            self._normalizer.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        )
        data = Ragged.of_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = find_segment_boundaries(data.values, self._unspanned)
        ids = self._segments.encode(
            data, is_boundary, lambda misses: map(self._best_path, misses)
        )
        if self._byte_ids:
            return ids
        is_known = ids.values != self._unknown_id
        return ids.where(
            is_known | is_run_start(ids.values) | is_run_start(ids.owners())
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Out-of-vocabulary ids are treated as unknown."""
        in_range = (ids.values >= 0) & (ids.values < len(self._surfaces))
        valid_ids = np.where(in_range, ids.values, self._unknown_id)
        surfaces = Ragged.of_bytes(self._surfaces.take(valid_ids))
        prefix = _SPACE_MARK if self._adds_leading_space else ""
        return [
            data.tobytes()
            .decode(errors="replace")
            .removeprefix(prefix)
            .replace(_SPACE_MARK, " ")
            for data in Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        ]

    def _best_path(self, text: str) -> list[int]:
        best = [0.0] * (len(text) + 1)
        back = [""] * (len(text) + 1)
        for last_index, (piece, length, score) in self._automaton.iter(text):
            end = last_index + 1
            total = best[end - length] + score
            if (not back[end] or total > best[end]) and self._may_follow(
                back[end - length], piece
            ):
                best[end], back[end] = total, piece

        ids, end = [], len(text)
        while end:
            if back[end]:
                ids.append(self._ids[back[end]])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                )
            else:
                ids.append(self._unknown_id)
            end -= len(back[end]) or 1
        return ids[::-1]

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether piece `right` can follow `left`, which is empty at the start of a path."""
        if not self._by_merges:
            return True
        is_valid = self._neighbours.get((left, right))
        if is_valid is None:
            if len(self._neighbours) > _MAX_CACHED_PAIRS:
                self._neighbours.clear()
            is_valid = self._merged(left + right) == (
                [left, right] if left else [right]
            )
            self._neighbours[left, right] = is_valid
        return is_valid

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            priorities = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            index = priorities.index(max(priorities))
            if priorities[index] == -math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def _get_surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return {CONTROL: "", UNKNOWN: _UNKNOWN_MARK}.get(piece.kind, piece.text).encode()
