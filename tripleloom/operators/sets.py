"""Compare sets stored as one row per member, without an all-pairs comparison."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from tripleloom.functions.shares import meets_min_share
from tripleloom.operators.bundles import Bundle, Bundles, Columns, matches, pair_starts
from tripleloom.operators.frames import totals
from tripleloom.operators.ordering import position_in_group
from tripleloom.operators.skew import rows_per_tile, salted_join, tiled_join
from tripleloom.sources.scratch import Staged, stage

# Pairs only need to be summed, so a bundle can hold more of them than regular rows.
_PAIRS_PER_ROW = 3


class Profiles(NamedTuple):
    """Deduplicated sets. Owners of identical sets share a profile, keyed by the smallest owner."""

    owners: DataFrame
    """(owner, profile)"""
    items: DataFrame
    """(profile, item, owners): each profile's items and its number of owners."""


def profiles(members: DataFrame, owner_col: str, item_col: str) -> Profiles:
    """Group owners with identical item sets, so that each distinct set is processed once.

    `members` must be unique on (owner, item). Sets are identified by their size and a 128-bit
    fingerprint that is partially aggregated before the shuffle, so no set is ever collected.
    """
    members = members.select(owner_col, item_col)
    fingerprints = members.groupBy(owner_col).agg(
        count("*").alias("_size"),
        *(
            bit_xor(xxhash64(lit(seed), item_col)).alias(f"_bits_{seed}")
            for seed in (0, 1)
        ),
    )
    key_cols = fingerprints.columns[1:]
    distinct_sets = fingerprints.groupBy(key_cols).agg(
        F.min(owner_col).alias("profile"), count("*").alias("owners")
    )
    assignments = stage(
        salted_join(fingerprints, distinct_sets, key_cols).drop(*key_cols)
    )
    representatives = assignments.filter(col(owner_col) == col("profile"))
    items = salted_join(members, representatives, owner_col).select(
        "profile", item_col, "owners"
    )
    return Profiles(assignments.select(owner_col, "profile"), stage(items))


class CooccurringPairs(NamedTuple):
    """Pairs of left and right items that co-occur in more than one owner.

    Heavy owners can produce too many pairs to materialize, so theirs are kept in factorized form.
    """

    pairs: DataFrame
    """(left, right, count): pairs with at least one non-heavy owner, counted over all owners."""
    profiles: DataFrame | None = None
    """(left, profile): left items with the same heavy owners share a profile."""
    by_profile: DataFrame | None = None
    """(profile, right, count): pairs for those left items, counted over heavy owners only."""


def count_cooccurrences(
    left: DataFrame, right: DataFrame, owner_col: str
) -> CooccurringPairs:
    """Count the owners of each item pair, avoiding the cross product for owners of two huge sets.

    Each input must have exactly two columns, `owner_col` and an item column, and no duplicates.
    """
    (x,), (y,) = (set(side.columns) - {owner_col} for side in (left, right))
    sizes = totals(
        owner_col,
        left.selectExpr(owner_col, "1 AS lefts"),
        right.selectExpr(owner_col, "1 AS rights"),
    )
    pair_count = expr("double(lefts) * rights")
    is_heavy = pair_count > rows_per_tile(left.sparkSession)
    cost = expr("lefts + rights") + when(is_heavy, 0).otherwise(
        pair_count / _PAIRS_PER_ROW
    )
    staged_sizes = Staged(sizes, heavy=count_if(is_heavy), work=F.sum(cost))
    bundles = Bundles(left.sparkSession, staged_sizes.measured["work"] or 0)
    if not staged_sizes.measured["heavy"]:
        return CooccurringPairs(_count_pairs(left, right, owner_col, bundles, least=2))

    heavy_owners = stage(staged_sizes.rows.filter(is_heavy).select(owner_col))
    left_profiles = profiles(
        salted_join(left, heavy_owners, owner_col, "left_semi"), x, owner_col
    )
    by_profile = stage(
        tiled_join(left_profiles.items, right, owner_col).groupBy("profile", y).count()
    )
    light_dfs = (
        salted_join(side, heavy_owners, owner_col, "left_anti")
        for side in (left, right)
    )
    light_counts = stage(
        _count_pairs(*light_dfs, owner_col, bundles, least=1).toDF(x, y, "ordinary")
    )
    with_profiles = salted_join(light_counts, left_profiles.owners, x, "left")
    pairs = (
        salted_join(with_profiles, by_profile, ["profile", y], "left")
        .select(x, y, expr("ordinary + zeroifnull(count) AS count"))
        .filter("count > 1")
    )
    return CooccurringPairs(pairs, left_profiles.owners, by_profile.filter("count > 1"))


def _count_pairs(
    left: DataFrame, right: DataFrame, owner_col: str, bundles: Bundles, least: int
) -> DataFrame:
    """Return (left, right, count) for item pairs with `least` or more owners."""
    (x,), (y,) = (side.drop(owner_col).schema for side in (left, right))

    def emit_partial_counts(bundle: Bundle) -> Iterator[pa.Table]:
        left_items = bundle.table("left", 2)
        right_items = bundle.table("right", 2)
        for i, j in matches(left_items[0], right_items[0]):
            pairs = _sum_by_pair(
                np.stack([left_items[1, i], right_items[1, j], np.ones_like(i)])
            )
            yield bundles.slices("pairs", pairs, bundles.of(*pairs[:2]))

    def merge_counts(bundle: Bundle) -> Columns:
        pairs = _sum_by_pair(bundle.table("pairs", 3))
        return pairs[:, pairs[2] >= least]

    partial_counts = bundles.pass_on(
        emit_partial_counts,
        bundles.deal("left", left.select(owner_col, x.name)),
        bundles.deal("right", right.select(owner_col, y.name)),
    )
    schema = (
        f"x {x.dataType.simpleString()}, y {y.dataType.simpleString()}, count BIGINT"
    )
    return bundles.rows(merge_counts, schema, partial_counts).toDF(
        x.name, y.name, "count"
    )


def _sum_by_pair(pairs: Columns) -> Columns:
    """Group by the first two columns and sum the third."""
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
    group_starts = pair_starts(*pairs[:2])
    return np.vstack([pairs[:2, group_starts], np.add.reduceat(pairs[2], group_starts)])


def count_intersection(left: DataFrame, right: DataFrame) -> int:
    """Count rows common to two materialized tables. Each must contain distinct integer pairs."""

    def count_duplicates(bundle: Bundle) -> list[np.ndarray]:
        pairs = bundle.table("pairs", 2)
        return [
            np.array([pairs.shape[1] - len(pair_starts(*pairs[:, np.lexsort(pairs)]))])
        ]

    combined = left.union(right)
    bundles = Bundles(left.sparkSession, combined.count() / _PAIRS_PER_ROW)
    counts = bundles.rows(
        count_duplicates, "shared BIGINT", bundles.deal("pairs", combined)
    )
    return counts.agg(F.sum("shared")).first()[0] or 0


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_shared: int = 1
) -> DataFrame:
    """Find set pairs with Jaccard similarity >= `threshold` and at least `min_shared` common items.

    `members` must be unique on (set, item). Returns (a, b, size_a, size_b, shared, similarity) with
    a < b. The result is exact.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items sorted by ascending frequency,
    two similar sets must share an item in their prefixes. Only prefix items generate candidate
    pairs, so an item found in nearly every set sorts last and generates none.
    """
    members = members.toDF("set", "item")
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    with_frequency = salted_join(members, frequencies, "item")
    ranked = position_in_group(with_frequency, ["set"], ["frequency", "item"])
    suffix_length = col("group_size") - col("position")
    prefixes = stage(
        ranked.filter(
            (col("frequency") > 1)
            & (suffix_length >= min_shared)
            & meets_min_share(suffix_length, threshold, col("group_size"))
        ).select("item", "set", "group_size", suffix_length.alias("left_over"))
    )
    # Two sets meet the threshold if their overlap is at least this fraction of their summed sizes.
    overlap_ratio = threshold / (1 + threshold)
    small_size = col("small_size")
    large_size = col("large_size")
    small_df = prefixes.toDF("item", "small", "small_size", "small_left")
    large_df = prefixes.toDF("item", "large", "large_size", "large_left")
    candidates = stage(
        tiled_join(
            small_df.filter(
                meets_min_share(col("small_left"), 2 * overlap_ratio, small_size)
            ),
            large_df,
            "item",
        )
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small") < col("large")))
        )
        .filter(
            meets_min_share(
                F.least("small_left", "large_left"),
                overlap_ratio,
                small_size + large_size,
            )
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
    probes = tiled_join(candidates, members.toDF("small", "item"), "small")
    overlap = col("shared")
    is_ordered = col("small") < col("large")
    return (
        salted_join(
            probes, members.toDF("large", "item"), ["large", "item"], "left_semi"
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(
            (overlap >= min_shared)
            & meets_min_share(overlap, overlap_ratio, small_size + large_size)
        )
        .select(
            F.least("small", "large").alias("a"),
            greatest("small", "large").alias("b"),
            when(is_ordered, small_size).otherwise(large_size).alias("size_a"),
            when(is_ordered, large_size).otherwise(small_size).alias("size_b"),
            overlap,
            (overlap / (small_size + large_size - overlap)).alias("similarity"),
        )
    )
