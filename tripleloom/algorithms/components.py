"""Weakly and strongly connected components.

Both use minimum-label propagation with pseudorandom labels. Labels are the `xxhash64` of the vertex
id, which is a bijection on 64-bit integers, so they never collide and the results are exact.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    when,
    xxhash64,
)

from tripleloom.algorithms.adjacency import STEPS_PER_STAGE, with_reversed_graph
from tripleloom.algorithms.blocks import Arrays, Block, Blocks, compute_xxh64
from tripleloom.algorithms.traversal import propagate_minimum
from tripleloom.operators.frames import totals, union_all
from tripleloom.operators.relationships import join_endpoint_attributes
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage

# Stop trimming once a pass retains more than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Return (id, component, size), grouping by all columns except `id`.

    Each component is identified by its smallest vertex id.
    """
    group_cols = [column for column in members.columns if column != "id"]
    components = members.groupBy(group_cols).agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return salted_join(members, components, group_cols).select(
        "id", "component", "size"
    )


def connected_components(edges: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Return (id, component, size) per vertex. `edges` must include both directions of each edge.

    Each level propagates labels for a few steps, then contracts vertices that share a label. This
    shortens every path by a constant factor, so even a long chain needs only a few levels.

    With `in_blocks`, the first level, which is by far the largest, shuffles packed label arrays.
    """
    levels = []
    while True:
        labels, label_edges = (
            _propagate_labels_in_blocks
            if in_blocks and not levels
            else _propagate_labels
        )(edges)
        levels.append(labels)
        contracted = Staged(
            label_edges.filter("src <> dst").distinct(), edges=F.count("*")
        )
        if not contracted.measured["edges"]:
            break
        edges = contracted.rows

    final_labels = levels.pop().withColumn("level", lit(len(levels)))
    while levels:
        parent_labels = final_labels.select(
            col("id").alias("value"), col("value").alias("merged"), "level"
        )
        final_labels = salted_join(levels.pop(), parent_labels, "value", "left").select(
            "id",
            coalesce("merged", "value").alias("value"),
            coalesce("level", lit(len(levels))).alias("level"),
        )
    return assign_component_ids(stage(final_labels))


def _propagate_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (id, value) labels after a few steps, and the (src, dst) edges between labels."""
    vertices = edges.selectExpr("src AS id", "xxhash64(src) AS value").distinct()
    labels = propagate_minimum(edges, vertices, steps=STEPS_PER_STAGE)
    return labels, join_endpoint_attributes(edges, labels).selectExpr(
        "src_value AS src", "dst_value AS dst"
    )


def _propagate_labels_in_blocks(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Block-based `_propagate_labels`. Uses unhashed ids as labels and drops same-label edges."""
    steps = [*[_send_labels] * (STEPS_PER_STAGE + 1), _filter_crossing_edges]
    with Blocks(edges.select("src", "dst"), symmetric=True) as blocks:
        state = blocks.advance(blocks.blank(), *steps)
        labels = blocks.unpack(state, "id BIGINT, value BIGINT")
        return labels, blocks.unpack(state, "src BIGINT, dst BIGINT")


def _send_labels(block: Block) -> Iterator[Arrays]:
    labels = block.state.get("value", block.ids).copy()
    if "value" in block.state:
        (received_labels,) = block.heard("value")
        min_hashes = compute_xxh64(labels)
        received_hashes = compute_xxh64(received_labels)
        np.minimum.at(min_hashes, block.receivers, received_hashes)
        is_min = received_hashes == min_hashes[block.receivers]
        labels[block.receivers[is_min]] = received_labels[is_min]
    block.state["value"] = labels
    return block.tell(value=labels)


def _filter_crossing_edges(block: Block) -> None:
    (src_labels,), dst_labels = (
        block.heard("value"),
        block.state["value"][block.receivers],
    )
    block.state |= {
        "src": src_labels[src_labels != dst_labels],
        "dst": dst_labels[src_labels != dst_labels],
    }


def strong_components(edges: DataFrame) -> DataFrame:
    """Return (id, component, size) for vertices in non-singleton strongly connected components."""
    template = edges.selectExpr("src AS id", "0 AS attempt", "0 AS above")
    component_dfs = _split_into_components(edges.filter("src <> dst"))
    return assign_component_ids(union_all([template.limit(0), *component_dfs])).filter(
        col("size") > 1
    )


def condensation(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (id, component, size) per vertex, and the (src, dst) edges between components."""
    cyclic_components = strong_components(edges)
    components = stage(
        vertices.select("id")
        .join(cyclic_components, "id", "left")
        .selectExpr(
            "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
        )
    )
    component_edges = join_endpoint_attributes(edges, components).selectExpr(
        "src_component AS src", "dst_component AS dst"
    )
    return components, stage(component_edges.filter("src <> dst").distinct())


def bow_tie(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the bow-tie decomposition of the graph as (id, component, size, zone).

    The zones are 'core' (the largest strongly connected component), 'in' (reaches the core), 'out'
    (reachable from the core) and 'other'. A single forward-backward search from the best-connected
    vertex usually finds both the core and the zones.
    """
    pivot = (
        _find_cycle_candidates(edges)
        .orderBy(least("ins", "outs").desc(), "id")
        .limit(1)
    )
    colours = _colour_vertices(edges, pivot.withColumn("value", col("id")))
    component_dfs = [
        _find_seed_components(colours, attempt=-1),
        *_split_into_components(_filter_unresolved_edges(edges, colours)),
    ]
    components = stage(
        vertices.select("id")
        .join(assign_component_ids(union_all(component_dfs)), "id", "left")
        .withColumn("component", coalesce("component", "id"))
        .fillna({"size": 1})
    )
    core_vertex = stage(components.orderBy(desc("size"), "id").limit(1).select("id"))
    if component_dfs[0].join(core_vertex, "id", "left_semi").isEmpty():
        colours = _colour_vertices(edges, core_vertex.withColumn("value", col("id")))
    from_core = col("above").isNotNull()
    to_core = col("below").isNotNull()
    zone = when(from_core & to_core, "core").when(to_core, "in").when(from_core, "out")
    return components.join(colours, "id", "left").select(
        "id", "component", "size", zone.otherwise("other").alias("zone")
    )


def _split_into_components(edges: DataFrame) -> list[DataFrame]:
    """Find components by colouring, drop edges between colours, and repeat on the remainder.

    All vertices of a component have the same ancestors and descendants, so they get the same two
    colours and no edge within an unresolved component is dropped.
    """
    component_dfs = []
    for attempt in count():
        trimmed = _trim_acyclic_edges(edges)
        if not trimmed.measured["edges"]:
            break
        seeds = trimmed.rows.select(col("src").alias("id")).distinct()
        colours = _colour_vertices(
            trimmed.rows, seeds.withColumn("value", xxhash64(lit(attempt), "id"))
        )
        component_dfs.append(_find_seed_components(colours, attempt))
        edges = _filter_unresolved_edges(trimmed.rows, colours)
    return component_dfs


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return (id, outs, ins) for vertices with in- and out-edges. Only these can be on a cycle."""
    degrees = totals(
        "id",
        edges.select(col("src").alias("id"), lit(1).alias("outs")),
        edges.select(col("dst").alias("id"), lit(1).alias("ins")),
    )
    return degrees.filter("outs > 0 AND ins > 0")


def _trim_acyclic_edges(edges: DataFrame) -> Staged:
    """Repeatedly drop edges of vertices that cannot be on a cycle, until a pass removes too few."""
    current = Staged(edges, edges=F.count("*"))
    while current.measured["edges"]:
        candidates = _find_cycle_candidates(current.rows).select("id")
        previous = current
        current = Staged(
            join_endpoint_attributes(current.rows, candidates), edges=F.count("*")
        )
        previous.discard()
        if (
            current.measured["edges"]
            > _TRIM_RATIO_THRESHOLD * previous.measured["edges"]
        ):
            break
    return current


def _colour_vertices(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (id, above, below): the minimum seed value among ancestors and among descendants."""
    initial_labels = seeds.withColumn("forward", explode(lit([True, False])))
    labels = propagate_minimum(
        with_reversed_graph(edges), initial_labels, within=["forward"]
    )
    return labels.groupBy("id").agg(
        F.min(when(col("forward"), col("value"))).alias("above"),
        F.min(when(~col("forward"), col("value"))).alias("below"),
    )


def _find_seed_components(colours: DataFrame, attempt: int) -> DataFrame:
    """Return vertices coloured by the same seed in both directions, which form its component."""
    return colours.filter("above = below").select(
        "id", lit(attempt).alias("attempt"), "above"
    )


def _filter_unresolved_edges(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """Return the edges that may belong to a component that has not been found yet."""
    return (
        join_endpoint_attributes(edges, colours, "left")
        .filter("src_above <=> dst_above AND src_below <=> dst_below")
        .filter("(src_above = src_below) IS NOT TRUE")
        .select("src", "dst")
    )
