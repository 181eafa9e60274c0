"""Link-based ranking: PageRank variants and HITS (hubs and authorities)."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tripleloom.algorithms.adjacency import STEPS_PER_STAGE, Adjacency, reverse_edges
from tripleloom.algorithms.blocks import Arrays, Block, Blocks
from tripleloom.operators.frames import totals, union_all
from tripleloom.operators.skew import rows_per_tile, salted_join
from tripleloom.shipping import ship_library
from tripleloom.sources.scratch import Staged, stage

# Virtual vertex that collects the score not propagated along edges. Real ids are never negative.
_DANGLING_POOL_ID = -1
_BLOCK_STEPS_PER_STAGE = 11


def random_walk_scores(
    vertices: DataFrame,
    edges: DataFrame,
    restart_cols: Sequence[str],
    graph_cols: Sequence[str] = (),
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank for multiple restart distributions and independent graphs at once.

    Each of the `restart_cols` in `vertices` must sum to 1 per graph. It is used as the initial
    distribution, for restarts, and to redistribute the score of dangling vertices. The scores are
    returned in columns of the same names. `graph_cols` identify the graph that a row belongs to.

    A vertex's score is the sum of its incoming contributions plus its restart share of a pool. With
    multiple graphs, each pool is a virtual vertex with edges to wherever its shares flow next. Each
    step is then one join and one aggregation, with no total to collect and broadcast.
    """
    if not graph_cols:
        return _run_walk_in_blocks(vertices, edges, restart_cols, steps, damping)
    staged_transitions = _build_transitions(vertices, edges, graph_cols)
    vertex_transitions = staged_transitions.rows
    pools = vertices.select(
        *graph_cols, lit(_DANGLING_POOL_ID).cast("bigint").alias("id")
    ).distinct()
    weight_cols = {name: f"_weight_{name}" for name in restart_cols}
    pool_transitions = (
        vertex_transitions.unionByName(
            pools.withColumnRenamed("id", "dst"), allowMissingColumns=True
        )
        .groupBy(*graph_cols, lit(_DANGLING_POOL_ID).alias("src"), "dst")
        .agg(
            *(
                zeroifnull(F.sum(col(n) * col("share"))).alias(w)
                for n, w in weight_cols.items()
            )
        )
    )
    weight_exprs = (
        col("share").alias(weight_col) for weight_col in weight_cols.values()
    )
    transitions = vertex_transitions.select(
        *graph_cols, "src", "dst", *weight_exprs
    ).unionByName(pool_transitions)

    restart_mass = when(col("dst") == _DANGLING_POOL_ID, 1 - damping).otherwise(0.0)
    update_exprs = [
        (damping * F.sum(col(name) * col(weight_col)) + restart_mass).alias(name)
        for name, weight_col in weight_cols.items()
    ]
    with Adjacency(transitions, graph_cols) as adjacency:

        def run_step(state: DataFrame) -> DataFrame:
            received = (
                adjacency.send(state).groupBy("dst", *graph_cols).agg(*update_exprs)
            )
            return received.withColumnRenamed("dst", "id")

        state = adjacency.repeat(
            pools.withColumns(dict.fromkeys(restart_cols, lit(1.0))), run_step, steps
        )
    staged_transitions.discard()

    link_scores = state.withColumnsRenamed(
        {name: f"_linked_{name}" for name in restart_cols}
    )
    scored = vertices.join(link_scores, [*graph_cols, "id"], "left")
    pool_state = state.where(col("id") == _DANGLING_POOL_ID).drop("id")
    pool_scores = pool_state.withColumnsRenamed(
        {name: f"_pooled_{name}" for name in restart_cols}
    )
    scored = salted_join(scored, pool_scores, graph_cols)
    pool_cols = {name: col(f"_pooled_{name}") for name in restart_cols}
    score_exprs = (
        (zeroifnull(f"_linked_{n}") + col(n) * pool_cols[n]).alias(n)
        for n in restart_cols
    )
    return scored.select(*graph_cols, "id", *score_exprs)


def _run_walk_in_blocks(
    vertices: DataFrame,
    edges: DataFrame,
    restart_cols: Sequence[str],
    steps: int,
    damping: float,
) -> DataFrame:
    """Run PageRank on a single graph.

    Edges are partitioned by source, so contributions are pre-aggregated before the shuffle.
    """
    send_step = partial(_send_contributions, names=restart_cols, damping=damping)
    walk_steps = [
        *[send_step] * steps,
        partial(_update_scores, names=restart_cols, damping=damping),
    ]
    with Blocks(reverse_edges(edges.select("src", "dst"))) as blocks:
        state, staged = blocks.pack(vertices.select("id", *restart_cols)), None
        for offset in range(0, len(walk_steps), _BLOCK_STEPS_PER_STAGE):
            previous, staged = staged, blocks.advance(
                state, *walk_steps[offset:][:_BLOCK_STEPS_PER_STAGE]
            )
            state = staged.rows
            if previous:
                previous.discard()
        return blocks.unpack(
            staged, ", ".join(["id BIGINT", *(f"{n} DOUBLE" for n in restart_cols)])
        )


def _compute_scores(block: Block, names: Sequence[str], damping: float) -> Arrays:
    """Compute scores from messages and restart weights. The first step returns just the weights."""
    received = {name: np.zeros(len(block.ids)) for name in names}
    dangling_mass = []
    for message, route in zip(block.mail(), block.routes, strict=False):
        dangling_mass.append(message["_pools"])
        for name in names:
            received[name][route] += message[name]
    if not dangling_mass:
        return {name: block.state[name] for name in names}
    restart_mass = damping * np.sum(dangling_mass, axis=0) + 1 - damping
    scores = {
        name: block.state[name] * mass
        for name, mass in zip(names, restart_mass, strict=True)
    }
    state_indices = np.searchsorted(block.state["id"], block.ids)
    for name in names:
        scores[name][state_indices] += damping * received[name]
    return scores


def _update_scores(block: Block, names: Sequence[str], damping: float) -> None:
    block.state |= _compute_scores(block, names, damping)


def _send_contributions(
    block: Block, names: Sequence[str], damping: float
) -> Iterator[Arrays]:
    """Send each block the summed contributions to its vertices, and this block's dangling mass."""
    scores = _compute_scores(block, names, damping)
    state_indices = np.searchsorted(block.state["id"], block.ids)
    out_degrees = np.bincount(
        state_indices[block.receivers], minlength=len(block.state["id"])
    )
    dangling_mass = np.array([scores[name][out_degrees == 0].sum() for name in names])
    contributions = {
        name: (scores[name] / np.maximum(out_degrees, 1))[state_indices]
        for name in names
    }
    for dst, src in block.inbound():
        yield {"_pools": dangling_mass} | {
            name: np.bincount(dst, contributions[name][src]) for name in names
        }


def compute_page_rank_per_graph(
    vertices: DataFrame,
    edges: DataFrame,
    graph_col: str,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank separately for each value of `graph_col`, as (`graph_col`, id, score).

    Graphs that fit in a tile are hashed into buckets and run all their steps locally after a single
    shuffle. Larger graphs fall back to `random_walk_scores`.
    """
    spark = edges.sparkSession
    ship_library(spark)
    graph_rows = union_all(
        [
            vertices.select(graph_col, "id"),
            edges.selectExpr(graph_col, "src AS id", "dst"),
        ]
    )
    counts = graph_rows.groupBy(graph_col).agg(
        count("*").alias("size"), count("dst").alias("edges")
    )
    is_large = col("size") > rows_per_tile(spark)
    sizes = Staged(counts, large=count_if(is_large), total=F.sum("size"))
    large_graphs = sizes.rows.where(is_large).selectExpr(
        graph_col, "1 / (size - edges) AS score"
    )

    small_graph_rows = (
        salted_join(graph_rows, large_graphs, graph_col, "left_anti")
        if sizes.measured["large"]
        else graph_rows
    )
    num_buckets = (sizes.measured["total"] or 0) // rows_per_tile(spark) + 1
    schema = vertices.select(graph_col, "id", lit(0.0).alias("score")).schema
    small_graph_scores = (
        small_graph_rows.withColumn(
            "bundle", pmod(xxhash64(graph_col), lit(num_buckets))
        )
        .groupBy("bundle")
        .applyInArrow(
            lambda table: _rank_graph_batch(table, graph_col, steps, damping), schema
        )
    )
    if not sizes.measured["large"]:
        return small_graph_scores
    large_graph_vertices = stage(
        salted_join(vertices.select(graph_col, "id"), large_graphs, graph_col)
    )
    large_graph_edges = stage(salted_join(edges, large_graphs, graph_col, "left_semi"))
    large_graph_scores = random_walk_scores(
        large_graph_vertices, large_graph_edges, ["score"], [graph_col], steps, damping
    )
    return small_graph_scores.unionByName(large_graph_scores)


def _rank_graph_batch(
    batch: pa.Table, graph_col: str, steps: int, damping: float
) -> pa.Table:
    """Run PageRank in memory on whole graphs. Rows with a `dst` are edges; others are vertices."""
    is_edge = batch["dst"].is_valid()
    edges = batch.filter(is_edge)
    vertices = batch.filter(pc.invert(is_edge)).select([graph_col, "id"])

    def build_index(table: pa.Table, id_col: str) -> pd.MultiIndex:
        return pd.MultiIndex.from_arrays(
            [table[graph_col].to_numpy(), table[id_col].to_numpy()]
        )

    index = build_index(vertices, "id")
    src, dst = (
        index.get_indexer(build_index(edges, id_col)) for id_col in ("id", "dst")
    )
    graph_codes = index.codes[0]
    out_degrees = np.bincount(src, minlength=len(index))
    scores = uniform_scores = 1 / np.bincount(graph_codes)[graph_codes]
    for _ in range(steps):
        received = np.bincount(
            dst, scores[src] / out_degrees[src], minlength=len(index)
        )
        dangling_mass = np.bincount(graph_codes, scores * (out_degrees == 0))[
            graph_codes
        ]
        scores = (
            damping * received
            + (damping * dangling_mass + 1 - damping) * uniform_scores
        )
    return vertices.append_column("score", pa.array(scores))


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, graph_cols: Sequence[str]
) -> Staged:
    """Add each edge's transition probability (`share`), and link dangling vertices to the pool."""
    join_keys = [*graph_cols, "src"]
    out_degrees = vertices.withColumnRenamed("id", "src").join(
        edges.groupBy(join_keys).count(), join_keys, "left"
    )
    weights = Staged(out_degrees.withColumn("share", 1 / coalesce("count", lit(1))))
    dangling_edges = weights.rows.where(col("count").isNull()).withColumn(
        "dst", lit(_DANGLING_POOL_ID)
    )
    transitions = Staged(
        salted_join(edges, weights.rows, join_keys)
        .unionByName(dangling_edges)
        .drop("count")
    )
    weights.discard()
    return transitions


def hubs_and_authorities(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Return HITS scores as (id, hub, authority) for vertices with edges. Each score sums to 1.

    Normalization commutes with the sums, so it runs only after every fifth step, which is often
    enough to prevent overflow on any graph.
    """

    def propagate(adjacency: Adjacency, scores: DataFrame) -> DataFrame:
        received = adjacency.send(scores).groupBy(col("dst").alias("id"))
        return received.agg(F.sum("score").alias("score"))

    def normalize(staged: Staged, scores: DataFrame, name: str = "score") -> DataFrame:
        return scores.select(
            "id", (col("score") / (staged.measured["total"] or 1.0)).alias(name)
        )

    total = F.sum("score")
    with Adjacency(edges) as forward, Adjacency(reverse_edges(edges)) as backward:
        in_degrees = edges.groupBy(col("dst").alias("id")).agg(
            count("*").alias("score")
        )
        authorities = forward.stage(in_degrees, total=total)
        for completed_steps in range(1, steps, STEPS_PER_STAGE):
            scores = normalize(authorities, authorities.rows)
            for _ in range(min(STEPS_PER_STAGE, steps - completed_steps)):
                scores = propagate(forward, propagate(backward, scores))
            authorities = forward.stage(scores, total=total)
        hubs = forward.stage(propagate(backward, authorities.rows), total=total)
        return totals(
            "id",
            normalize(hubs, forward.result(hubs), "hub"),
            normalize(authorities, forward.result(authorities), "authority"),
        )
