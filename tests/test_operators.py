"""Test join, ordering and set comparison operators for correctness and skew handling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.releases import build_edge_case_release
from tripleloom.analytics.categories import category_link_graph, category_stats
from tripleloom.analytics.cocitation import co_cited_pages
from tripleloom.operators import queries
from tripleloom.operators.ordering import (
    add_row_numbers,
    position_in_group,
    top_per_group,
    with_neighbour,
)
from tripleloom.operators.relationships import group_members
from tripleloom.operators.sets import profiles, count_cooccurrences, find_similar_sets
from tripleloom.operators.skew import Tiling, salted_join, tiled_join
from tripleloom.sources.scratch import stage


def get_largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(strained, how):
    rng = random.Random(3)
    keys = ["hot"] * 200 + ["unknown"] * 100 + [None] * 100 + list("abcdef")
    df = create_df(
        strained, [(key, rng.randrange(50)) for key in keys], "key STRING, x INT"
    )
    lookup = create_df(
        strained, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key STRING, y INT"
    )
    assert_same_rows(salted_join(df, lookup, "key", how), df.join(lookup, "key", how))


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_salted_join_spreads_hot_key_across_partitions(strained, payload):
    df = strained.range(0, 3000, 1, 24).selectExpr(
        "id div 2900 AS key", f"{payload} AS x"
    )
    lookup = create_df(strained, [(0, "hot"), (1, "cold")], "key BIGINT, y STRING")
    assert get_largest_partition_share(df.join(lookup, "key")) > 0.95
    assert get_largest_partition_share(salted_join(df, lookup, "key")) < 0.7


def test_tile_assignment_is_stable_under_floating_point_noise(strained):
    def build_df(noise: float):
        return strained.range(0, 500, 1, 2).selectExpr(
            "id", "0 AS key", f"id + {noise}D AS total"
        )

    tiling = Tiling.for_lookup(build_df(0.0), "key")
    first_run, rerun = (
        to_sorted_rows(tiling.left(build_df(noise)).drop("total"))
        for noise in (0.0, 1e-9)
    )
    assert first_run == rerun
    assert len({tile for *_, tile in first_run}) > 5


def test_tiled_join_matches_regular_join_and_limits_skew(strained):
    left = create_df(
        strained, [(int(i > 80), i % 70) for i in range(90)], "key INT, x INT"
    )
    right = create_df(strained, [(int(i > 50), i) for i in range(55)], "key INT, y INT")
    assert_same_rows(tiled_join(left, right, "key"), left.join(right, "key"))
    assert get_largest_partition_share(tiled_join(left, right, "key")) < 0.7


def test_unmatched_hot_key_is_tiled(strained):
    left = strained.range(200).selectExpr("0 AS key", "id")
    assert (
        Tiling.for_pairs(
            left, create_df(strained, [(1,)], "key INT"), "key"
        ).grids.count()
        == 1
    )


def test_rows_are_numbered_in_order_across_partitions(strained):
    values = random.Random(4).sample(range(10**6), 500)
    df = create_df(strained, [(value,) for value in values], "value INT").repartition(7)
    numbered = add_row_numbers(df, [desc("value")], "n")
    assert numbered.count == 500
    assert_same_rows(
        numbered.rows.select("n", "value"), enumerate(sorted(values, reverse=True))
    )


def test_position_and_lag_in_group_spanning_partitions(strained):
    sizes = {"a": 2, "hot": 300, "z": 1}
    df = create_df(
        strained,
        [(g, 10 * i) for g, n in sizes.items() for i in range(n)],
        "g STRING, x INT",
    )
    assert_same_rows(
        position_in_group(df, ["g"], ["x"]),
        [(g, 10 * i, i, n) for g, n in sizes.items() for i in range(n)],
    )
    assert_same_rows(
        with_neighbour(df, "g", ["x"], -1, {"before": "x"}),
        [
            (g, 10 * i, 10 * i - 10 if i else None)
            for g, n in sizes.items()
            for i in range(n)
        ],
    )


def test_group_members_splits_duplicates_across_blocks(strained):
    members = create_df(
        strained,
        [("L", "u", m) for m in "cbbbbba"],
        "label STRING, uri STRING, member STRING",
    )
    blocks = group_members(members, block_size=3).select(
        "block_no", "members", "group_size"
    )
    assert_same_rows(blocks, [(0, list("abb"), 7), (1, list("bbb"), 7), (2, ["c"], 7)])


def test_top_per_group_limits_before_the_shuffle(spark):
    df = stage(spark.range(100).withColumn("g", col("id") % 2))
    top_df = top_per_group(df, ["g"], [desc("id")], 2)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_executed_plan(top_df).rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("threshold", "min_shared"), [(Fraction(1, 2), 2), (Fraction(3, 10), 1)]
)
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold, min_shared):
    rng = random.Random(5)
    sets = [{0, *rng.sample(range(14), rng.randint(0, 9))} for _ in range(80)]
    members = create_df(
        spark,
        [(s, item) for s, items in enumerate(sets) for item in items],
        "s INT, i INT",
    )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= min_shared and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert_same_rows(find_similar_sets(members, threshold, min_shared), expected)


def test_cooccurrence_counts_include_unexpanded_owners(strained):
    rng = random.Random(13)
    left, right = (
        [(owner, item) for owner in range(3, 20) for item in rng.sample(range(12), 3)]
        + [(owner, item) for owner in range(3) for item in rng.sample(range(2, 30), 20)]
        for _ in range(2)
    )
    counts = Counter((x, y) for a, x in left for b, y in right if a == b)
    result = count_cooccurrences(
        create_df(strained, left, "owner INT, x INT"),
        create_df(strained, right, "owner INT, y INT"),
        "owner",
    )
    profile_pairs = result.profiles.join(result.by_profile, "profile").drop("profile")
    all_pairs = result.pairs.unionByName(profile_pairs).groupBy("x", "y").max("count")
    assert_same_rows(
        all_pairs, [(*pair, count) for pair, count in counts.items() if count > 1]
    )


def test_owners_of_equal_sets_share_a_profile(spark):
    rng = random.Random(6)
    sets = [frozenset(rng.sample(range(5), rng.randint(1, 4))) for _ in range(100)]
    members = create_df(
        spark,
        [(s, item) for s, items in enumerate(sets) for item in items],
        "s INT, i INT",
    )
    result = profiles(members, "s", "i")
    assert_same_rows(
        result.owners, [(s, sets.index(items)) for s, items in enumerate(sets)]
    )
    assert_same_rows(
        result.items,
        [
            (sets.index(items), i, n)
            for items, n in Counter(sets).items()
            for i in items
        ],
    )


def test_ids_ignore_row_order_duplicates_and_partitioning(
    spark, strained, awkward_dir, tmp_path
):
    release = build_edge_case_release()
    release.lines = {
        dump: lines[::-1] + lines[::3] for dump, lines in release.lines.items()
    }
    index = to_sorted_rows(queries.node_index(spark, awkward_dir))
    assert_same_rows(
        queries.node_index(strained, release.write_tables(tmp_path)), index
    )
    ids = defaultdict(list)
    for label, _, node_id in index:
        ids[label].append(node_id)
    assert ids["Page"] + ids["Category"] + ids["Ontology"] == list(range(len(index)))


def test_link_encoding_parses_each_line_once_without_python_udfs(spark, small_dir):
    plan = get_executed_plan(queries.page_rels(spark, small_dir))
    assert plan.count("split(") == 1
    assert "Python" not in plan
