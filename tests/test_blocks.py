"""Tests that block-based algorithms are independent of partitioning and use little storage."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.brute_force import Graph
from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tripleloom.algorithms import blocks, components, cores, estimates, ranking
from tripleloom.operators import skew
from tripleloom.session import clone_session
from tripleloom.sources import scratch
from tripleloom.sources.files import Files


def cut(spark, edges_per_block: int):
    return clone_session(spark, {blocks.EDGES_PER_BLOCK: str(edges_per_block)})


def tables(spark, graph: Graph):
    vertices_df = create_df(spark, zip(graph.vertices), "id BIGINT")
    return vertices_df, create_df(spark, graph.edges, "src BIGINT, dst BIGINT")


def build_random_graph(num_vertices: int, num_edges: int) -> Graph:
    """Build a random graph whose last vertex is isolated."""
    rng = random.Random(3)
    return Graph(
        range(num_vertices),
        [tuple(rng.sample(range(num_vertices - 1), 2)) for _ in range(num_edges)],
    )


def test_vertex_value_is_sent_once_per_block_regardless_of_edge_count(spark):
    def count_sent_values(block):
        block.measures["sent"] = sum(
            len(message["id"]) for message in block.tell(id=block.ids)
        )

    with blocks.Blocks(
        spark.range(1, 1000).selectExpr("0L AS src", "id AS dst")
    ) as star_graph:
        assert (
            star_graph.advance(
                star_graph.blank(), count_sent_values, measures=["sent"]
            ).measured["sent"]
            == 2
        )


def test_neighbourhood_sizes_are_independent_of_block_size(spark):
    graph = build_random_graph(400, 2400)
    default_blocks_df = estimates.estimate_neighbourhood_sizes(*tables(spark, graph))
    small_blocks_df = estimates.estimate_neighbourhood_sizes(
        *tables(cut(spark, 3000), graph)
    )
    assert default_blocks_df.agg(F.min("reach"), F.max("reach") > 300).first() == (
        1,
        True,
    )
    assert_same_rows(small_blocks_df, default_blocks_df)


def test_batched_betweenness_is_exact_and_retains_no_intermediate_layers(spark):
    graph = build_random_graph(9, 30)
    batched_session = clone_session(
        spark, {estimates.EDGE_VISITS_PER_BATCH: str(5 * len(graph.edges))}
    )
    with scratch.temporary_scratch(spark):
        result_df = estimates.betweenness(*tables(batched_session, graph))
        assert_same_rows(result_df, graph.betweenness().items())
        # One path for the pivots, plus initial state and scores for two batches in two directions.
        assert (
            sum(map(Files(spark).exists, scratch._temporary_paths.get()))
            == 1 + 2 * 2 * 2
        )


def test_compute_xxh64_matches_spark_xxhash64(spark):
    ids, expected = np.array(
        to_sorted_rows(spark.range(-3, 50).selectExpr("id", "xxhash64(id, 7L)"))
    ).T
    assert list(
        blocks.compute_xxh64(np.array([7]), blocks.compute_xxh64(ids)).astype(np.int64)
    ) == list(expected)


def test_core_numbers_of_clique_with_path_match_reference_across_blocks_and_stages(
    spark,
):
    graph = Graph(
        range(18), [*combinations(range(6), 2), *pairwise(range(5, 18))]
    ).undirected()
    result_df = cores.core_numbers(tables(cut(spark, 15), graph)[1])
    assert_same_rows(result_df, graph.core_numbers().items())


def test_random_walk_with_restart_matches_personalized_page_rank_across_blocks(spark):
    graph = build_random_graph(40, 70)
    seeds = {0, 7, 39}
    vertices_df, edges_df = tables(cut(spark, 20), graph)
    restart_df = vertices_df.withColumn(
        "score", col("id").isin(seeds).cast("int") / len(seeds)
    )
    result_df = ranking.random_walk_scores(restart_df, edges_df, ["score"])
    assert_same_rows(result_df, graph.page_rank(seeds).items())


@pytest.mark.parametrize("tile", [1000, 40], ids=["all small", "one large"])
def test_page_rank_per_graph_matches_reference_regardless_of_graph_size(spark, tile):
    session = clone_session(spark, {skew.ROWS_PER_TILE: str(tile)})
    graphs = list(
        enumerate(
            [
                build_random_graph(30, 60),
                build_random_graph(6, 8),
                build_random_graph(3, 0),
            ]
        )
    )
    vertices = create_df(
        session,
        [(graph_id, v) for graph_id, graph in graphs for v in graph.vertices],
        "g INT, id BIGINT",
    )
    edges = [(graph_id, *edge) for graph_id, graph in graphs for edge in graph.edges]
    edges = create_df(session, edges, "g INT, src BIGINT, dst BIGINT")
    expected = [
        (graph_id, *pair)
        for graph_id, graph in graphs
        for pair in graph.page_rank(set(graph.vertices)).items()
    ]
    assert_same_rows(
        ranking.compute_page_rank_per_graph(vertices, edges, "g"), expected
    )


def test_block_initialized_connected_components_on_long_chains(spark):
    chains = [range(60), range(60, 62), range(62, 70)]
    pairs = [
        pair
        for chain in chains
        for a, b in pairwise(chain)
        for pair in ((a, b), (b, a))
    ]
    edges_df = create_df(cut(spark, 50), pairs, "src BIGINT, dst BIGINT")
    expected = [(vertex, chain[0], len(chain)) for chain in chains for vertex in chain]
    assert_same_rows(
        components.connected_components(edges_df, in_blocks=True), expected
    )
