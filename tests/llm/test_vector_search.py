"""Tests that k-d tree search matches brute-force top-k inner product search."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tripleloom.llm.kd_tree import INT64_MAX, NO_SCORE, TopK, KDTree
from tripleloom.llm.vector_search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(
    queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    def clamped_inner_product(a: list[int], b: list[int]) -> int:
        return max(min(sum(x * y for x, y in zip(a, b)), INT64_MAX), -INT64_MAX)

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_inner_product(query, vector), i)
            for i, vector in rows
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("width", "spread"), [(2, 2), (3, 200), (40, 50)])
def test_sharded_block_search_matches_brute_force_with_ties(strained, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (600, width))
    vectors[::3] = vectors[0]
    rows = [(i - 300, vector) for i, vector in enumerate(vectors.tolist())]
    queries = [*rows[::10], (999, [0] * width)]
    result_df = top_inner_products(
        create_df(strained, queries, VECTOR_SCHEMA),
        create_df(strained, rows, VECTOR_SCHEMA),
        5,
        4,
        100,
        25,
    )
    assert_same_rows(result_df, find_top_k_brute_force(queries, rows, 5))


def test_bounding_boxes_and_lower_bounds_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(float)
    tree = KDTree(np.arange(20_000), vectors, leaf_size=16)
    query_ids = np.arange(50)
    top_k = TopK(np.full(50, NO_SCORE), np.full(50, NO_SCORE), k=5)
    baseline_score_count = tree.search(query_ids, vectors[:50], top_k)
    assert baseline_score_count < 0.02 * 50 * 20_000
    bounded_top_k = TopK(top_k.scores[:, 0], top_k.ids[:, 0], k=5)
    assert (
        tree.search(query_ids, vectors[:50], bounded_top_k) < baseline_score_count / 2
    )


def test_edge_case_vectors(spark):
    vectors = [[1, 2], [3], [], [2**62, 2**62], [-(2**62), 1], [2**30 + 1, 0]]
    valid_rows = list(enumerate(vectors, 1))
    invalid_rows = [(7, None), (8, [1, None]), (None, [9, 9]), (1, [1, 2]), (2, [4])]
    vectors_df = create_df(
        spark,
        [(*row, "x") for row in valid_rows + invalid_rows],
        f"{VECTOR_SCHEMA}, shard string",
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 9, 1, 3),
        find_top_k_brute_force(valid_rows, valid_rows, 9),
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert to_sorted_rows(top_inner_products(empty_df, single_row_df, 5)) == []
    assert to_sorted_rows(top_inner_products(single_row_df, empty_df, 5)) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_null_values(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    vectors_df = create_df(spark, enumerate(vectors), "i int, vector array<float>")
    actual = to_sorted_rows(vectors_df.select("i", quantize("vector", 256)))
    assert actual == [(0, (128, -1)), (1, None), (2, None), (3, None), (4, None)]
