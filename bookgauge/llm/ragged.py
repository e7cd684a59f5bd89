"""Variable-length lists stored as flat values and offsets, for vectorized NumPy batch processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(np.sum(lengths))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert a numeric Arrow list array, treating null lists as empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> RaggedArray:
        """Reinterpret the bytes of each Arrow string or binary value as a row of `dtype`."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first value."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return np.split(self.values, self.offsets[1:])[:-1]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        dropped_before = np.flatnonzero(~mask).searchsorted(self.offsets)
        return RaggedArray(self.values[mask], self.offsets - dropped_before)

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the `lookup` row at that index."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def append(self, value: int, times: int = 1) -> RaggedArray:
        """Return a copy with `value` appended to each row the given number of times."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], times), value)
        return RaggedArray.of_lengths(values, self.lengths + times)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` per row. `weights` must be aligned with `values`."""
        sums = np.bincount(self.owners(), weights, len(self))
        return sums.astype(np.float64 if weights.dtype.kind == "f" else np.int64)

    def histograms(self, bins: np.ndarray, num_bins: int) -> np.ndarray:
        """Count the occurrences of each bin per row. `bins` must be aligned with `values`."""
        flat_indices = np.repeat(np.arange(len(self)) * num_bins, self.lengths)
        flat_indices += bins
        return np.bincount(flat_indices, minlength=len(self) * num_bins).reshape(
            len(self), num_bins
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        arrays = self.offsets * self.values.itemsize, np.ascontiguousarray(self.values)
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
