"""Graph traversal to arbitrary depth: distances, reachability and transitive closure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tripleloom.algorithms.adjacency import Adjacency
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged


def propagate_minimum(
    edges: DataFrame,
    initial_state: DataFrame,
    within: Sequence[str] = (),
    steps: int | None = None,
) -> DataFrame:
    """Propagate the minimum `value` along edges from the (id, value) rows in `initial_state`.

    Only vertices whose value just decreased send messages. Runs until convergence, or for `steps`
    iterations. Unreachable vertices are omitted. `within` is passed to `Adjacency`.
    """
    value = col("value")
    current = struct("id", value, value.alias("before"))
    message = struct(col("dst").alias("id"), value, lit(None).alias("before"))
    has_decreased = ~F.min("value").eqNullSafe(F.min("before"))
    initial_state = initial_state.select(
        *within, "id", "value", lit(True).alias("active")
    )

    with Adjacency(edges, within) as adjacency:

        def run_superstep(state: DataFrame) -> DataFrame:
            return (
                adjacency.send(state, col("active"), "left")
                .select(*within, inline(array(current, message)))
                .filter(col("id").isNotNull())
                .groupBy("id", *within)
                .agg(F.min("value").alias("value"), has_decreased.alias("active"))
            )

        if steps is None:
            return adjacency.settle(initial_state, run_superstep)
        return adjacency.repeat(initial_state, run_superstep, steps).drop("active")


def breadth_first_search(
    edges: DataFrame, sources: DataFrame, apart: Sequence[str] = (), load: int = 1
) -> DataFrame:
    """Return (id, distance) for each reachable vertex, in hops from the nearest `id` in `sources`.

    Sources are grouped by the `apart` columns, and each group is searched independently. `load` is
    passed to `Adjacency`.

    Each iteration shuffles and writes only the frontier. Visited vertices stay cached and
    partitioned by key, in sorted runs of 1, 2, 4, ... layers, so a row is reshuffled only once each
    time the depth doubles.
    """
    keys, row_count = [*apart, "id"], count("*")
    discovered = sources.select(keys).distinct()
    layers = []
    visited_runs: dict[int, DataFrame] = {}
    with Adjacency(edges, load=load) as adjacency:
        while True:
            layer = discovered.withColumn("distance", lit(len(layers)))
            layers.append(adjacency.stage(layer, size=row_count))
            if not layers[-1].measured["size"]:
                break
            frontier, span = layers[-1].rows, 1
            while span in visited_runs:
                visited_runs.pop(span).unpersist()
                span *= 2
            run = Staged.read_all(layers[-span:], frontier.sparkSession).select(keys)
            visited_runs[span] = (
                run.repartition(*keys).sortWithinPartitions(keys).persist()
            )
            discovered = (
                adjacency.send(frontier)
                .select(*apart, col("dst").alias("id"))
                .distinct()
            )
            for run in visited_runs.values():
                discovered = discovered.join(run.hint("merge"), keys, "left_anti")
    for run in visited_runs.values():
        run.unpersist()
    return Staged.read_all(layers, edges.sparkSession)


def shortest_path_tree(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the `breadth_first_search` result with a predecessor column, `via`.

    `via` is the smallest predecessor id on any shortest path, or null for a source.
    """
    distances = breadth_first_search(edges, sources)
    predecessors = (
        salted_join(edges, distances.withColumnRenamed("id", "src"), "src")
        .groupBy(col("dst").alias("id"), (col("distance") + 1).alias("distance"))
        .agg(F.min("src").alias("via"))
    )
    return distances.join(predecessors, ["id", "distance"], "left")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (origin, id, distance) for each pair of distinct vertices joined by a directed path."""
    origins = edges.selectExpr("src AS origin", "src AS id")
    return breadth_first_search(edges, origins, apart=["origin"], load=32).filter(
        "distance > 0"
    )
