"""Text tokenization using a vocabulary file from the `tokenizers` library.

Most words in a corpus repeat frequently. If a vocabulary never merges across word boundaries, each
worker caches the token ids of recent words in a fixed-size table and calls the library only on
cache misses. Caching does not change the ids.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from tripleloom.llm.arrays import Ragged, concat_ranges, slices

_SLOT_BITS = 21
_KEY_BYTES = 24
_IDS_PER_SLOT = 12
_BYTES_PER_CALL = 16 << 10
# Odd multipliers for hashing the three 64-bit parts of a cache key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Row n keeps the first n bytes of a key.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialized with tasks, so only the driver needs the vocabulary file.

    Set `by_word` only if the ids are unchanged by splitting text between a visible character and
    a space or line feed, and between a letter and a comma or period. This holds when letters,
    punctuation and whitespace are separated before merging, as in classic byte-level BPE.
    """

    definition: str = field(repr=False)
    size: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, by_word: bool = False
    ) -> "Tokenizer":
        """Load the vocabulary file `name` from `folder`, which defaults to $TOKENIZER_DIR."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(
            definition,
            tokenizers.Tokenizer.from_str(definition).get_vocab_size(),
            by_word,
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce no ids.

        Special tokens are not added, but any that appear in the text get their ids, as in the
        `tokenizers` library.
        """
        encoder = _get_encoder(self)
        data = Ragged.of_bytes(texts)
        if not self.by_word:
            return encoder.encode_each(data)
        words = _split_words(data)
        ids = encoder.encode_words(words)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, data.offsets)]
        )


def _split_words(texts: Ragged) -> Ragged:
    """Split at text boundaries and at byte positions guaranteed to be safe under `by_word`."""
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    # All non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_boundary = np.zeros(len(data) + 1, bool)
    next_byte = data[1:]
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    is_boundary[texts.offsets] = True
    return Ragged(data, np.flatnonzero(is_boundary))


class _CachedEncoder:
    """A `tokenizers` tokenizer with a direct-mapped cache indexed by word hash."""

    def __init__(self, tokenizer: Tokenizer):
        self._library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self._ids = np.zeros(_IDS_PER_SLOT << _SLOT_BITS, tokenizer.id_type)

    def encode_each(self, texts: Ragged) -> Ragged:
        strings = [
            text.decode(errors="replace")
            for text in texts.as_binaries().to_numpy(False)
        ]
        ids = [
            encoding.ids
            for chunk in slices(texts.lengths, _BYTES_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                strings[chunk], add_special_tokens=False
            )
        ]
        values = np.fromiter(chain.from_iterable(ids), self._ids.dtype)
        return Ragged.of_lengths(values, np.fromiter(map(len, ids), np.int64))

    def encode_words(self, words: Ragged) -> Ragged:
        lengths = words.lengths
        keys, slots = _keys_and_slots(words)
        key_diff = self._keys.take(slots, axis=0) ^ keys
        is_mismatch = (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0
        misses = np.flatnonzero(is_mismatch | (lengths > _KEY_BYTES))
        missed_words = words.as_binaries().take(misses).dictionary_encode()
        dict_indices = missed_words.indices.to_numpy()
        encoded = self.encode_each(Ragged.of_bytes(missed_words.dictionary))

        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = encoded.lengths[dict_indices]
        cached_ids = self._ids.take(
            concat_ranges(slots * _IDS_PER_SLOT, counts), mode="clip"
        )
        ids = Ragged.of_lengths(cached_ids, counts)
        missed_ids = encoded.values[
            concat_ranges(encoded.offsets[dict_indices], counts[misses])
        ]
        ids.values[concat_ranges(ids.offsets[misses], counts[misses])] = missed_ids

        to_cache = misses[
            (lengths[misses] <= _KEY_BYTES) & (counts[misses] <= _IDS_PER_SLOT)
        ]
        target_slots, first_indices = np.unique(slots[to_cache], return_index=True)
        to_cache = to_cache[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        ids_to_cache = ids.values[
            concat_ranges(ids.offsets[to_cache], counts[to_cache])
        ]
        self._ids[concat_ranges(target_slots * _IDS_PER_SLOT, counts[to_cache])] = (
            ids_to_cache
        )
        return ids


def _keys_and_slots(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the cache key and slot of each word.

    A key is the word's leading bytes, inverted so that none is 0, then zero-padded.
    """
    padded = np.concatenate([~words.values, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(words.values) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    keys = windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(words.lengths, axis=0, mode="clip")
    hashes = (
        keys[:, 0] * _HASH_MULTIPLIERS[0]
        + keys[:, 1] * _HASH_MULTIPLIERS[1]
        + keys[:, 2] * _HASH_MULTIPLIERS[2]
    )
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIERS[0]
    return keys, (hashes >> (64 - _SLOT_BITS)).view(np.int64)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> _CachedEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedEncoder(tokenizer)
