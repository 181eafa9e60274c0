"""Approximate path metrics whose exact values would require a search from every vertex."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, xxhash64

from tripleloom.algorithms import sketches
from tripleloom.algorithms.adjacency import reverse_edges, with_self_loops
from tripleloom.algorithms.blocks import Blocks
from tripleloom.algorithms.path_counts import path_credits
from tripleloom.operators.frames import totals
from tripleloom.operators.ordering import top_overall
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import stage

# Limits the number of edges times the number of pivots searched in one batch.
EDGE_VISITS_PER_BATCH = "spark.tripleloom.graph.edgeVisitsPerBatch"
_MAX_PIVOTS_PER_BATCH = 1024


def estimate_neighbourhood_sizes(
    vertices: DataFrame, edges: DataFrame, max_hops: int = 4, sketch_bits: int = 10
) -> DataFrame:
    """Estimate how many vertices each vertex reaches within 1 to `max_hops` hops.

    Returns (id, hops, reach), where `reach` includes the vertex itself.

    Each vertex holds a HyperLogLog sketch of its neighbourhood and merges in the sketches of its
    out-neighbours (Boldi, Rosa and Vigna, 2011). A 10-bit sketch uses 1 KB and has about 3% error.
    Small neighbourhoods are counted directly. Sketches are sent compressed, once per block.
    """
    reversed_edges = with_self_loops(
        reverse_edges(edges.select("src", "dst")), vertices
    )
    hop_range = range(1, max_hops + 1)
    steps = (
        partial(sketches.grow, bits=sketch_bits, hops=h, last=max_hops)
        for h in hop_range
    )
    reach_cols = [f"reach_{hops}" for hops in (0, *hop_range)]
    with Blocks(
        reversed_edges, work=_estimate_work(vertices, edges, 1 << sketch_bits)
    ) as blocks:
        init_step = partial(sketches.start_alone, bits=sketch_bits)
        state = blocks.advance(blocks.blank(), init_step, *steps)
        estimates = blocks.unpack(
            state, ", ".join(f"{name} BIGINT" for name in ("id", *reach_cols))
        )
    return estimates.select(
        "id", posexplode(array(reach_cols)).alias("hops", "reach")
    ).filter("hops > 0")


def _estimate_work(vertices: DataFrame, edges: DataFrame, vertex_bytes: int) -> int:
    """Estimate `work` for blocks that store `vertex_bytes` per vertex and send them compressed."""
    return (8 * vertices.count() + edges.count()) * vertex_bytes // 400


def betweenness(
    vertices: DataFrame, edges: DataFrame, error: float = 0.02
) -> DataFrame:
    """Estimate betweenness centrality as (id, betweenness), normalized over all ordered pairs.

    Pivots are sampled by hash, and all shortest paths from and to them are counted over the whole
    graph. A vertex's credit is scaled linearly by its distance from the pivot, so that vertices
    near a pivot are not overestimated (Geisberger, Sanders and Schultes, 2008). The estimate is
    unbiased, and exact if every vertex is a pivot.

    For a centrality b, a single pivot's estimate has a variance of at most about 2b. The number of
    pivots keeps the standard error below `error` for b = 1/8; for other values the bound scales
    with sqrt(b). Pivots are processed in batches, with one batch per direction on disk at a time.
    """
    if error <= 0:
        raise ValueError("the error must be above 0")
    num_vertices = vertices.count()
    num_pivots = min(math.ceil(1 / (2 * error) ** 2), num_vertices)
    scale = num_vertices / max(num_pivots * (num_vertices - 1) * (num_vertices - 2), 1)
    pivots = stage(top_overall(vertices.select("id"), [xxhash64("id")], num_pivots))
    spark, edges = edges.sparkSession, edges.select("src", "dst")
    batch_limit = int(spark.conf.get(EDGE_VISITS_PER_BATCH, str(1 << 31))) // max(
        edges.count(), 1
    )
    batch_size = max(min(num_pivots, batch_limit, _MAX_PIVOTS_PER_BATCH), 1)

    def get_pivot_batch(offset: int) -> DataFrame:
        searches = pivots.select("id", (col("position") - 1 - offset).alias("search"))
        return searches.filter(col("search").between(0, batch_size - 1))

    def compute_credits(directed_edges: DataFrame) -> list[DataFrame]:
        with Blocks(
            directed_edges, work=_estimate_work(vertices, edges, 8 * batch_size)
        ) as blocks:
            return [
                path_credits(blocks, get_pivot_batch(offset), batch_size)
                for offset in range(0, num_pivots, batch_size)
            ]

    jobs = (partial(compute_credits, df) for df in (edges, reverse_edges(edges)))
    forward, backward = run_concurrently(spark, *jobs)
    zero_credits = vertices.select("id", lit(0.0).alias("credit"))
    credits = totals("id", zero_credits, *forward, *backward)
    return credits.select("id", (col("credit") * scale).alias("betweenness"))
