"""Binary format for token shards, which hold whole documents compressed with one grammar.

A shard consists of the magic bytes ``RPT1``, eight arrays, and a CRC-32 of the preceding bytes. The
arrays are the five `Grammar` fields, per-document token counts, document id validity flags, and the
ids split into low and high halves. Each array is stored as its length (8 bytes), bit width (1 byte)
and bit-packed values. All values are little-endian.
"""

import io
import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltally.llm.kernels.grammar import Grammar

_MAGIC = b"RPT1"
_ARRAY_HEADER = "<QB"
_N_ARRAYS = 8


class Shard(NamedTuple):
    """The ids, token counts and compressed tokens of consecutive documents."""

    doc_ids: pa.Array
    n_tokens: np.ndarray
    grammar: Grammar


def serialize_shard(shard: Shard) -> bytes:
    """Serialize a shard to its binary storage format."""
    has_id = shard.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    id_halves = shard.doc_ids.fill_null(0).to_numpy().astype("<i8").view("<u4")
    body = _MAGIC + b"".join(
        map(_pack_array, [*shard.grammar, shard.n_tokens, has_id, id_halves])
    )
    return body + _checksum(body)


def deserialize_shard(data: bytes) -> Shard:
    """Parse the output of `serialize_shard`. Raises `ValueError` if the data is corrupt."""
    stream = io.BytesIO(data)
    if stream.read(len(_MAGIC)) != _MAGIC or _checksum(data[:-4]) != data[-4:]:
        raise ValueError("A token shard is damaged")
    *grammar, n_tokens, has_id, id_halves = (
        _unpack_array(stream) for _ in range(_N_ARRAYS)
    )
    doc_ids = pa.array(id_halves.astype("<u4").view("<i8"), mask=has_id == 0)
    return Shard(doc_ids, n_tokens, Grammar(*grammar))


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _pack_array(values: np.ndarray) -> bytes:
    bit_width = int(values.max(initial=0)).bit_length()
    value_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(value_bytes, axis=1, count=bit_width, bitorder="little")
    header = struct.pack(_ARRAY_HEADER, len(values), bit_width)
    return header + np.packbits(bits, bitorder="little").tobytes()


def _unpack_array(stream: io.BytesIO) -> np.ndarray:
    length, bit_width = struct.unpack(
        _ARRAY_HEADER, stream.read(struct.calcsize(_ARRAY_HEADER))
    )
    packed = stream.read(-(-length * bit_width // 8)) + bytes(8)
    int64_view = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
    bit_offsets = np.arange(length) * bit_width
    return int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1
