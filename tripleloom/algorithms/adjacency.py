"""Pre-partitioned, cached edges for iterative message passing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count_if, lit

from tripleloom.operators.sizes import fixed_partitions
from tripleloom.operators.skew import Tiling
from tripleloom.session import clone_session
from tripleloom.sources.scratch import Staged

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_STAGE = 5
# Reuse the same plan and generated code in every step. Shuffles must match the edge partitioning.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class Adjacency:
    """Cached edges, partitioned and sorted by `src`, with hot vertices salted to reduce skew.

    Each step shuffles only vertex state and aggregated messages, never the edges. Lost cache
    blocks are recomputed from the edge table, and state is staged every few steps.

    `within` lists columns that split the edges into independent graphs. `load` is the cost of a
    step relative to sending one message per edge. Use as a context manager.
    """

    def __init__(self, edges: DataFrame, within: Sequence[str] = (), load: int = 1):
        self._spark = edges.sparkSession
        num_partitions = fixed_partitions(edges, load)
        self._session = clone_session(
            self._spark,
            {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        )
        edges = edges.withColumnRenamed("src", "id")
        self._tiling = Tiling.for_lookup(edges, ["id", *within])
        self._edge_keys = {key: f"_edge_{key}" for key in self._tiling.join_keys}
        self._edges = (
            self._tiling.left(edges)
            .withColumnsRenamed(self._edge_keys)
            .repartition(num_partitions, *self._edge_keys.values())
            .sortWithinPartitions(*self._edge_keys.values())
        )

    def __enter__(self) -> "Adjacency":
        self._edges.persist().count()
        return self

    def __exit__(self, *error: object) -> None:
        self._edges.unpersist()

    def send(
        self, state: DataFrame, when: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join `state` to outgoing edges on `id`, with `when` as an optional extra condition."""
        conditions = [
            col(key) == col(edge_key) for key, edge_key in self._edge_keys.items()
        ]
        if when is not None:
            conditions.append(when)
        joined_df = self._tiling.right(state).join(
            self._edges.hint("merge"), conditions, how
        )
        return joined_df.drop(*self._edge_keys.values())

    def by_receiver(self, messages: DataFrame, *keys: str) -> GroupedData:
        """Group the messages of an undirected graph by receiver (renamed to `id`) and `keys`.

        The sender is renamed to `src`. Without hot vertices, a later grouping by `id` alone needs
        no extra shuffle. Otherwise messages are partially aggregated before the shuffle, so that
        a hub's raw messages never land in a single partition.
        """
        incoming_df = messages.withColumnRenamed("id", "src").withColumnRenamed(
            "dst", "id"
        )
        if self._tiling.grids is None:
            incoming_df = incoming_df.repartition("id")
        return incoming_df.groupBy("id", *keys)

    def stage(self, state: DataFrame, **measures: Column) -> Staged:
        """Stage `state` for use in subsequent steps."""
        return Staged(state, read_in=self._session, **measures)

    def result(self, staged: Staged) -> DataFrame:
        """Read staged state in the edges' original Spark session, for use after iterating."""
        return staged.read(self._spark)

    def repeat(
        self,
        state: DataFrame,
        step: Step,
        num_steps: int,
        per_stage: int = STEPS_PER_STAGE,
    ) -> DataFrame:
        """Apply `step` exactly `num_steps` times. Use `per_stage=1` if it reads state twice."""
        staged = self.stage(state)
        for completed_steps in range(0, num_steps, per_stage):
            staged = self._advance(
                staged, step, min(per_stage, num_steps - completed_steps)
            )
        return self.result(staged)

    def settle(
        self, state: DataFrame, step: Step, per_stage: int = STEPS_PER_STAGE
    ) -> DataFrame:
        """Apply `step` until convergence, when no row is `active`."""
        active_count = count_if("active")
        staged = self.stage(state, active=active_count)
        while staged.measured["active"]:
            staged = self._advance(staged, step, per_stage, active=active_count)
        return self.result(staged).drop("active")

    def _advance(
        self, staged: Staged, step: Step, num_steps: int, **measures: Column
    ) -> Staged:
        state = staged.rows
        for _ in range(num_steps):
            state = step(state)
        next_staged = self.stage(state, **measures)
        staged.discard()
        return next_staged


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for each `id`, so that vertices retain their state between steps."""
    self_loops_df = vertices.select(col("id").alias("src"), col("id").alias("dst"))
    return edges.unionByName(self_loops_df, allowMissingColumns=True)


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse, distinguished by `forward`, to traverse both at once."""
    reversed_df = reverse_edges(edges).withColumn("forward", lit(False))
    return edges.withColumn("forward", lit(True)).unionByName(reversed_df)
