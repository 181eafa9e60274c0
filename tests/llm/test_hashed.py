"""Tests that hash table lookups are exact and the Bloom filter has no false negatives."""

import numpy as np
import pytest

from tripleloom.llm.hashed import BloomFilter, HashedTable


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_table_lookup_is_exact(size):
    keys = np.arange(-size, size, 2)
    found, values = HashedTable(keys, keys + 7).find(
        lookup_keys := np.arange(-9000, 9000)
    )
    assert (found == np.isin(lookup_keys, keys)).all()
    assert (values == np.where(found, lookup_keys + 7, 0)).all()


@pytest.mark.parametrize(("max_bytes", "most_passed"), [(1 << 20, 0.02), (8, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, max_bytes, most_passed
):
    bloom_filter = BloomFilter(spark.range(0, 20_000, 2), 10_000, max_bytes)
    assert bloom_filter.may_hold(np.arange(0, 20_000, 2)).all()
    assert bloom_filter.may_hold(np.arange(1, 20_000, 2)).mean() <= most_passed
