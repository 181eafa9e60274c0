"""Semi and anti joins that use a Bloom filter to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType, LongType

from tripleloom.sources.scratch import Staged

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Above this many keys per word, the Bloom filter's false positive rate exceeds 50%.
_SATURATION_THRESHOLD = 32


class KeySet:
    """The values in column `on` of `keys`, with a Bloom filter built as a broadcast table.

    The filter has at most `max_words` rows and is skipped if the keys would saturate it. Results
    match a plain join either way. The probe side's `on` column must have the same type as the
    keys, although integer widths may differ.
    """

    def __init__(self, keys: DataFrame, on: str, max_words: int = 1 << 22):
        staged = Staged(keys.select(on), count=count("*"))
        self._keys = staged.rows
        self._on = on
        key_count = staged.measured["count"]
        self._words = min(key_count // KEYS_PER_WORD + 1, max_words)
        self._is_screened = key_count <= _SATURATION_THRESHOLD * self._words
        key_type = self._keys.schema[0].dataType
        self._hashed_as = LongType() if isinstance(key_type, IntegralType) else key_type

    def rows_in(self, df: DataFrame) -> DataFrame:
        return self._joined(self.split(df)[0], "left_semi")

    def rows_outside(self, df: DataFrame) -> DataFrame:
        candidates, unmatched = self.split(df)
        return self._joined(candidates, "left_anti").union(unmatched)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Matching is null-safe.

        Each output scans `df` separately, and neither shuffles it.
        """
        if not self._is_screened:
            return df, df.limit(0)
        bloom_df, condition = self._screen(df[self._on])
        return df.join(bloom_df, condition, "left_semi"), df.join(
            bloom_df, condition, "left_anti"
        )

    def mark_suspects(self, df: DataFrame, on: str, output_col: str) -> DataFrame:
        """Flag in `output_col` whether column `on` may be in the set, without shuffling `df`."""
        if not self._is_screened:
            return df.withColumn(output_col, lit(True))
        bloom_df, condition = self._screen(col(on))
        joined = df.join(bloom_df, condition, "left")
        return joined.select(*df.columns, col("_word").isNotNull().alias(output_col))

    def _screen(self, key: Column) -> tuple[DataFrame, Column]:
        """Return the broadcast Bloom filter and the join condition that probes it for `key`."""
        word_index, mask = self._marks(col(self._on))
        bloom_df = self._keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        word_index, mask = self._marks(key)
        condition = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return broadcast(bloom_df), condition

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, df[self._on] == self._keys[self._on], how)

    def _marks(self, key: Column) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for `key`."""
        hashed = xxhash64(key.cast(self._hashed_as))
        offsets = (
            shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", expr("1L"), offset.cast("int"))
            for offset in offsets
        )
        word_index = shiftrightunsigned(hashed, 32) % self._words
        return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)
