"""Build features that pages can share, such as a category or a neighbour.

A feature table holds distinct (page, trait) pairs, where `trait` is the feature ID. The models
aggregate counts per feature, which avoids pairwise comparison of pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    xxhash64,
    zeroifnull,
)

from tripleloom.operators.frames import union_all
from tripleloom.operators.skew import tiled_join
from tripleloom.sources.scratch import stage

FEATURE_KEY = ["kind", "trait"]
_FIXED_POINT_SCALE = 1 << 20


def union_features(feature_tables: Sequence[DataFrame]) -> DataFrame:
    """Union `feature_tables` into (page, trait, kind), where `kind` is the source table's index."""
    return stage(
        union_all(
            features.toDF("page", "trait").withColumn("kind", lit(kind))
            for kind, features in enumerate(feature_tables)
        )
    )


def fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point. Unlike a floating-point sum, the result is independent of row order."""
    return (
        zeroifnull(F.sum((value * _FIXED_POINT_SCALE).cast("bigint")))
        / _FIXED_POINT_SCALE
    )


def build_bias_feature(pages: DataFrame) -> DataFrame:
    """Return a constant feature for all pages, which captures overall popularity."""
    return pages.select("id", lit(0).cast("bigint"))


def build_neighbourhood_features(pages: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each page's closed neighbourhood (itself and its neighbours) as features."""
    return neighbours.select("src", "dst").union(pages.select("id", "id"))


def build_title_word_features(pages: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0))
    return pages.select("id", explode(words).alias("word")).select(
        "id", xxhash64("word")
    )


def build_parent_category_features(
    memberships: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    parents = tiled_join(memberships, hierarchy.toDF("parent", "category"), "category")
    return parents.select("page", "parent").distinct()


def build_min_hash_features(items: DataFrame, count: int = 4) -> DataFrame:
    """Return each page's MinHash items for `count` seeds. Pages with similar items share some.

    Hashing uses `item_hash` rather than item IDs, which shift when an unrelated item is added.
    """
    min_items = (
        min_by("item", xxhash64(lit(seed), "item_hash")) for seed in range(count)
    )
    signatures = items.groupBy("page").agg(
        array_distinct(array(*min_items)).alias("firsts")
    )
    return signatures.select("page", explode("firsts"))
