"""Parser for the vocabulary in a SentencePiece model file (protobuf)."""

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece kinds, model types and field numbers, as in the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADD_DUMMY_PREFIX = 3


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A parsed model. Scores are BPE merge priorities if `by_merges`, else log probabilities."""

    pieces: list[Piece]
    by_merges: bool
    adds_leading_space: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raises `ValueError` for unsupported features."""
    fields = list(_fields(model_bytes))
    entries = (
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
            entry.get(_KIND, NORMAL),
        )
        for entry in entries
    ]
    trainer, normalizer = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            "Only unigram and BPE models that put spaces before words are supported"
        )
    if any(piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    texts = {piece.text for piece in pieces if piece.kind == NORMAL}
    if not texts.issuperset("".join(texts)):
        raise ValueError("Every character of a piece must be a piece too")
    return PieceModel(
        pieces, model_type == _BPE, bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
