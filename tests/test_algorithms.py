"""Tests for the iterative graph algorithms against reference implementations."""

import random
import threading
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.brute_force import Graph
from tests.compare import assert_same_rows, create_df
from tests.releases import Release, broader, make_link_triple, topic
from tripleloom import load_graph
from tripleloom.algorithms import components, estimates, traversal
from tripleloom.algorithms.adjacency import Adjacency
from tripleloom.analytics.hierarchy import cycle_closing_edges
from tripleloom.sources.scratch import stage


@pytest.fixture(scope="module")
def graph(strained, awkward_dir):
    return load_graph(strained, awkward_dir)


@pytest.fixture(scope="module")
def model(awkward_dir) -> Graph:
    return Graph.of_pages(awkward_dir)


@pytest.fixture(scope="module")
def unlinked(spark, tmp_path_factory):
    release = Release(
        dump_wiki=[topic("A"), topic("B")], dump_links=[make_link_triple("A", "A")]
    )
    return load_graph(spark, release.write_tables(tmp_path_factory.mktemp("unlinked")))


@pytest.fixture(
    params=[("strained", "awkward_dir"), ("spark", "small_dir")], ids=["hot", "even"]
)
def either_graph(request) -> tuple:
    """Return a graph and its reference model, with or without skew, to cover both message paths."""
    session, data_dir = map(request.getfixturevalue, request.param)
    return load_graph(session, data_dir), Graph.of_pages(data_dir)


def tables(spark, reference_graph: Graph):
    vertices_df = create_df(
        spark, [(vertex,) for vertex in reference_graph.vertices], "id BIGINT"
    )
    return vertices_df, stage(
        create_df(spark, reference_graph.edges, "src BIGINT, dst BIGINT").coalesce(1)
    )


def compute_reference_bow_tie(reference_graph: Graph) -> list[tuple]:
    reachable = {
        vertex: reference_graph.reachable(vertex) for vertex in reference_graph.vertices
    }
    scc = {
        vertex: {other for other in reachable[vertex] if vertex in reachable[other]}
        for vertex in reachable
    }
    core_vertex = min(
        reference_graph.vertices, key=lambda vertex: (-len(scc[vertex]), vertex)
    )
    zones = {
        (True, True): "core",
        (True, False): "in",
        (False, True): "out",
        (False, False): "other",
    }
    return [
        (
            v,
            min(scc[v]),
            len(scc[v]),
            zones[core_vertex in reachable[v], v in reachable[core_vertex]],
        )
        for v in reachable
    ]


def test_bow_tie_core_is_largest_scc_when_highest_degree_vertex_is_outside_it(spark):
    star_edges = [(leaf, 0) for leaf in range(1, 6)] + [
        (0, leaf) for leaf in range(6, 11)
    ]
    cycle_edges = [
        *pairwise([20, 21, 22, 20]),
        *pairwise([11, 12, 13, 11]),
        (10, 20),
        (22, 12),
    ]
    reference_graph = Graph(range(24), star_edges + cycle_edges)
    assert_same_rows(
        components.bow_tie(*tables(spark, reference_graph)),
        compute_reference_bow_tie(reference_graph),
    )


def test_connected_components_on_long_chains(spark):
    vertex_ids = random.Random(8).sample(range(3000), 3000)
    chains = [vertex_ids[:2500], vertex_ids[2500:2998], vertex_ids[2998:]]
    reference_graph = Graph(
        vertex_ids, [edge for chain in chains for edge in pairwise(chain)]
    ).undirected()
    expected = [
        (vertex, min(chain), len(chain)) for chain in chains for vertex in chain
    ]
    assert_same_rows(
        components.connected_components(tables(spark, reference_graph)[1]), expected
    )


def test_bfs_handles_edges_without_size_statistics(spark):
    edges_df = spark.createDataFrame(
        [(0, 1), (1, 2), (2, 0), (3, 0)], "src BIGINT, dst BIGINT"
    )
    result_df = traversal.breadth_first_search(
        edges_df, create_df(spark, [(0,)], "id BIGINT")
    )
    assert_same_rows(result_df, [(0, 0), (1, 1), (2, 2)])


def test_betweenness_is_exact_when_every_vertex_is_a_pivot(strained):
    rng = random.Random(9)
    reference_graph = Graph(
        range(70), [tuple(rng.sample(range(69), 2)) for _ in range(300)]
    )
    result_df = estimates.betweenness(*tables(strained, reference_graph), error=0.01)
    assert_same_rows(result_df, reference_graph.betweenness().items())


def test_superstep_shuffles_state_and_messages_but_not_edges(spark):
    vertices_df, edges_df = tables(spark, Graph(range(9), pairwise(range(9))))
    with Adjacency(edges_df) as adjacency:
        state_df = adjacency.stage(vertices_df).rows
        for _ in range(3):
            state_df = (
                adjacency.send(state_df).select(col("dst").alias("id")).distinct()
            )
        plan = state_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1 + 3


def test_traversal_step_shuffles_frontier_but_not_visited_vertices(spark, monkeypatch):
    plans = []
    test_thread_id = threading.get_ident()
    original_stage = Adjacency.stage

    def stage_and_record_plan(adjacency, layer_df, **metrics):
        if threading.get_ident() == test_thread_id:
            plans.append(layer_df._jdf.queryExecution().executedPlan().toString())
        return original_stage(adjacency, layer_df, **metrics)

    monkeypatch.setattr(Adjacency, "stage", stage_and_record_plan)
    _, edges_df = tables(spark, Graph(range(8), pairwise(range(8))))
    assert traversal.transitive_closure(edges_df).count() == 28
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans[1:]] == [2] * 8
    assert [plan.count("LeftAnti") for plan in plans[1:]] == [1, 1, 2, 1, 2, 2, 3, 1]
