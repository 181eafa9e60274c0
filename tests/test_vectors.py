"""Test that page embeddings are independent of partitioning and that few vectors are shuffled."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import create_df, to_sorted_rows
from tripleloom.algorithms import blocks, placement
from tripleloom.learning import kmeans, smoothing, vectors
from tripleloom.operators.relationships import undirected
from tripleloom.session import clone_session
from tripleloom.sources.scratch import stage


def build_neighbours(spark, edges, edges_per_block: int):
    session = clone_session(spark, {blocks.EDGES_PER_BLOCK: str(edges_per_block)})
    return stage(undirected(create_df(session, edges, "src BIGINT, dst BIGINT")))


@pytest.mark.parametrize("edges_per_block", [700, 10**6])
def test_embeddings_match_degree_normalized_neighbour_sums(spark, edges_per_block):
    rng, size = random.Random(4), 200
    edges = [(0, i) for i in range(1, size)] + [
        rng.sample(range(size), 2) for _ in range(400)
    ]
    neighbours_df = build_neighbours(spark, edges, edges_per_block)
    adjacency = np.eye(size)
    sums = np.zeros((size, 32))
    for src, dst, bits in to_sorted_rows(
        neighbours_df.selectExpr("src", "dst", "xxhash64(0, dst)")
    ):
        adjacency[src, dst] = 1
        sums[src] += [(bits >> dim & 1) * 2 - 1 for dim in range(32)]
    degrees = adjacency.sum(axis=1, keepdims=True)
    for divisor in (degrees - 1, degrees, degrees):
        sums = adjacency @ (
            sums / np.linalg.norm(sums, axis=1, keepdims=True) / np.sqrt(divisor)
        )
    actual = [vector for _, vector in to_sorted_rows(vectors.embed(neighbours_df))]
    assert np.allclose(
        actual, sums / np.linalg.norm(sums, axis=1, keepdims=True), 1e-7, 1e-12
    )


def test_placement_limits_cross_block_vectors_for_cliques_and_hub(spark):
    def init_state(block):
        block.state |= {"sums": np.ones((len(block.ids), 32)), "terms": block.degrees}

    def count_vectors(block):
        messages = smoothing.relay(block)
        block.measures["sent"] = sum(
            len(msg["sums"]) + len(msg["totals"]) for msg in messages
        )

    clique_edges = [
        pair for i in range(1, 800, 8) for pair in combinations(range(i, i + 8), 2)
    ]
    edges_df = build_neighbours(
        spark, clique_edges + [(0, i) for i in range(1, 801)], 2000
    )
    with blocks.Blocks(edges_df, symmetric=True) as graph:
        placed = graph.move(
            graph.blank(), *placement.build_placement_steps(), init_state
        )
        assert (
            0
            < graph.advance(placed.rows, count_vectors, measures=["sent"]).measured[
                "sent"
            ]
            < 80
        )


def test_large_clique_is_split_across_blocks(spark):
    def check_size(block):
        block.measures["overfull"] = len(block.ids) > 80

    with blocks.Blocks(
        build_neighbours(spark, combinations(range(120), 2), 4000), True
    ) as graph:
        placed = graph.move(
            graph.blank(), *placement.build_placement_steps(), lambda block: None
        )
        assert not graph.advance(
            placed.rows, check_size, measures=["overfull"]
        ).measured["overfull"]


def test_points_are_quantized_before_join_shuffle(strained):
    vectors_df = stage(
        create_df(strained, [(1, [0.5, -1.0])], "id BIGINT, vector ARRAY<FLOAT>")
    )
    points_df = kmeans._prepare_points(
        vectors_df, stage(create_df(strained, [(1, "a")], "id BIGINT, name STRING"))
    )
    plan = points_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < min(plan.index("transform"), plan.index("xxhash64"))
    assert to_sorted_rows(points_df.drop("draw")) == [(1, (512, -1024))]
