"""Ragged arrays backed by flat NumPy buffers, for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array. Row `i` is `values[offsets[i] : offsets[i + 1]]`; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each index into `values`."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def sums(self) -> np.ndarray:
        """Return each row's sum, computed independently of the other rows."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def with_first(self, value: int) -> "Ragged":
        return self.of_lengths(
            np.insert(self.values, self.offsets[:-1], value), self.lengths + 1
        )

    def with_last(self, value: int) -> "Ragged":
        return self.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binaries(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    indices = np.repeat(starts - offsets, lengths)
    indices += np.arange(len(indices))
    return indices


def slices(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split rows into contiguous batches whose total size exceeds `budget` by at most one row."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices that reconstruct `values`.

    Deduplicates by hashing before sorting, which is faster when there are many duplicates.
    """
    encoded = pa.array(values).dictionary_encode()
    unique_values = encoded.dictionary.to_numpy()
    order = np.argsort(unique_values)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return unique_values[order], ranks.take(encoded.indices.to_numpy())


def look_up_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the row of `values` for each of `query_keys`, or zeros if the key is missing.

    `keys` must be non-empty and sorted in ascending order.
    """
    indices = np.searchsorted(keys, query_keys)
    result = values.take(indices, axis=0, mode="clip")
    result[keys.take(indices, mode="clip") != query_keys] = 0
    return result
