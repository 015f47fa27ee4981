"""Segment-level tokenization cache, so that repeated words cost only a lookup."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from reeltally.llm.kernels.arrays import Ragged

# Together these limit each worker's cache to about 80 MB.
_GENERATION_SIZE = 200_000
_MAX_CACHED_SEGMENT_BYTES = 48


def find_segment_boundaries(data: np.ndarray, can_split: np.ndarray) -> np.ndarray:
    """Flag split offsets in `data` using a 256x256 byte-pair table. Both ends are left False."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    return is_boundary


class SegmentCache:
    """Cache of token ids by segment. Entries unused for two generations are evicted."""

    def __init__(self) -> None:
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}

    def encode(
        self,
        texts: Ragged,
        is_boundary: np.ndarray,
        encode_fn: Callable[[list[str]], Iterable[list[int]]],
    ) -> Ragged:
        """Encode texts as 32-bit ids. No token may span a boundary. Mutates `is_boundary`."""
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct, encode_fn), pa.large_binary())
        ids = Ragged.of_bytes(packed.take(segments.indices), np.int32)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _packed_ids(self, segments: list[bytes], encode_fn: Callable) -> list[bytes]:
        if len(self._young) > _GENERATION_SIZE:
            self._young, self._old = {}, self._young
        packed = list(map(self._young.get, segments))
        young_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i in young_misses:
            packed[i] = self._old.pop(segments[i], None)
        uncached = [i for i in young_misses if packed[i] is None]
        for i, ids in zip(
            uncached, encode_fn([segments[i].decode() for i in uncached])
        ):
            packed[i] = array("i", ids).tobytes()
        for i in young_misses:
            if len(segments[i]) <= _MAX_CACHED_SEGMENT_BYTES:
                self._young[segments[i]] = packed[i]
        return packed
