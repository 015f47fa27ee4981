"""Array helpers for vectorized processing of document batches within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Contiguous variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `terms`, which has one entry per value."""
        totals = np.zeros(
            len(self), np.float64 if terms.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Truncate each row to the corresponding length in `lengths`."""
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def tiles(self, size: int) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield ``(row slice, tile)`` pairs of about `size` values each, never splitting a row."""
        tile_starts = run_starts(self.offsets[:-1] // size).tolist()
        for start, stop in pairwise([*tile_starts, len(self)]):
            offsets = self.offsets[start : stop + 1]
            tile = Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            yield slice(start, stop), tile

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return each row's values as raw bytes."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_strings(self) -> pa.LargeStringArray:
        """Convert rows of UTF-8 bytes to strings."""
        return self.to_binary().view(pa.large_string())

    def to_lists(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert the rows to an Arrow list array, taking the elements from `values` if given."""
        items = self.values if values is None else values
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), items)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def group_indices_by_key(keys: np.ndarray) -> Ragged:
    """Return one row of indices per distinct key, in ascending key order.

    Keys must be non-negative. When a key and its index fit in one integer, sorting the packed
    values is several times faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        packed = keys.astype(np.int64, copy=False) << index_bits
        packed |= np.arange(len(keys))
        packed.sort()
        indices = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    else:
        indices = np.argsort(keys)
        sorted_keys = keys[indices]
    return Ragged(indices, np.append(run_starts(sorted_keys), len(keys)))
