"""A hash table and a Bloom filter over 64-bit keys, compact enough to broadcast to every worker."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tripleloom.llm.tasks import map_batches
from tripleloom.operators.screening import BITS_PER_KEY, KEYS_PER_WORD


def _hashes(keys: np.ndarray) -> np.ndarray:
    """Hash the keys with a bijective mixing function, so distinct keys never collide."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


class HashedTable:
    """A key-value lookup table sorted by key hash, with a bucket index of probe start positions."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._hashes = np.append(_hashes(keys), np.iinfo(np.uint64).max)
        self._values = np.append(
            values[np.argsort(self._hashes[:-1])], values.dtype.type(0)
        )
        self._hashes.sort()
        self._shift = 65 - max(len(keys).bit_length(), 2)
        lower_bounds = np.arange(1 << 64 - self._shift, dtype=np.uint64) << self._shift
        self._starts = np.searchsorted(self._hashes, lower_bounds).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` and return a found mask and their values, with 0 for missing keys."""
        key_hashes = _hashes(keys)
        positions = self._starts.take(
            (key_hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(positions) < key_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self._hashes.take(positions[pending]) < key_hashes[pending]
            ]
        found = (self._hashes.take(positions) == key_hashes) & (
            positions < len(self._hashes) - 1
        )
        return found, self._values.take(positions) * found


class BloomFilter:
    """An approximate set membership test with false positives but no false negatives.

    Uses two bytes per key, capped at `max_bytes`. More keys only raise the false positive rate.
    """

    def __init__(self, keys: DataFrame, count: int, max_bytes: int = 32 << 20):
        """Build the filter from the single-column DataFrame `keys`, which has about `count` rows."""
        num_words = min(count // KEYS_PER_WORD + 1, max_bytes // 8)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_indices, masks = _marks(batch[0].drop_null().to_numpy(), num_words)
                yield pa.record_batch({"word": word_indices, "bits": masks})

        masks_by_word = map_batches(
            keys, compute_masks, "word long, bits long"
        ).groupBy("word")
        word_indices, masks = masks_by_word.agg(bit_or("bits")).toArrow().columns
        self._words = np.zeros(num_words, np.int64)
        self._words[word_indices.to_numpy()] = masks.to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _marks(keys, len(self._words))
        return self._words.take(word_indices) & masks == masks


def _marks(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 64-bit word index in the filter and its bitmask within that word."""
    hashes = _hashes(keys)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes >> (8 + 6 * i) & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks.view(
        np.int64
    )
