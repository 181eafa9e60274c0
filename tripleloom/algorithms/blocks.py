"""A graph partitioned into vertex blocks, for algorithms with many steps or large messages.

`Adjacency` shuffles one row per message. Here each step shuffles one row of compressed arrays per
pair of blocks. Both blocks know which vertex each array index refers to, so ids are not shuffled,
and a vertex's value is sent once per destination block rather than once per edge.

`spark.tripleloom.graph.edgesPerBlock` sets the block size. All incoming edges of a vertex are
stored in its block, so a high-degree vertex skews that block by eight bytes per incoming edge.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.operators.frames import union_all
from tripleloom.session import clone_session
from tripleloom.shipping import ship_library
from tripleloom.sources.scratch import Staged

EDGES_PER_BLOCK = "spark.tripleloom.graph.edgesPerBlock"
_MIN_EDGES_PER_TASK = 250_000
# Sentinel `sender` value for the row that holds a block's own state.
_STATE_SENDER_ID = -1
_MESSAGE_SCHEMA = "block INT, sender INT, data BINARY"
_LAYOUT_SCHEMA = "block INT, vertices BINARY, edges BINARY"
# Every shuffle must match the partitioning of the cached edges, and its files can be cleaned up
# once the step has been staged.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

Arrays = dict[str, np.ndarray]


class Block:
    """Task-local view of one block. Vertices are referenced by their index in `ids`.

    A step updates `state`, which is passed to the next step, and may record integer metrics in
    `measures`.
    """

    def __init__(self, layout: pa.Table, inbox: pa.Table):
        self._layout = layout
        self.state: Arrays = {}
        self.measures: dict[str, int] = {}
        self._mail: dict[int, pa.Scalar] = {}
        for sender, data in zip(
            inbox["sender"].to_pylist(), inbox["data"], strict=True
        ):
            if sender == _STATE_SENDER_ID:
                self.state |= _deserialize_arrays(data)
            else:
                self._mail[sender] = data

    @cached_property
    def _vertices(self) -> Arrays:
        return _deserialize_arrays(self._layout["vertices"][0])

    @cached_property
    def _edges(self) -> Arrays:
        return _deserialize_arrays(self._layout["edges"][0])

    @cached_property
    def number(self) -> int:
        return self._layout["block"][0].as_py()

    @cached_property
    def degrees(self) -> np.ndarray:
        """The in-degree of each vertex."""
        return np.bincount(self.receivers, minlength=len(self.ids))

    @property
    def ids(self) -> np.ndarray:
        """The block's vertex ids in ascending order."""
        return self._vertices["ids"]

    @property
    def routes(self) -> list[np.ndarray]:
        """The routing table: for each block, the indices of local vertices with an edge into it."""
        return np.split(self._vertices["routes"], self._vertices["cuts"])

    @property
    def receivers(self) -> np.ndarray:
        """The destination vertex index of each incoming edge."""
        return self._edges["receivers"]

    @property
    def weights(self) -> np.ndarray:
        return self._edges["weights"]

    def inbound(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each source block's edges as (indices into its route, sorted receiver indices)."""
        endpoints = (self._edges["senders"], self.receivers)
        return zip(
            *(np.split(indices, self._edges["cuts"]) for indices in endpoints),
            strict=True,
        )

    def mail(self) -> Iterator[Arrays]:
        """Lazily deserialize the messages from the previous step, ordered by sender block."""
        return (
            _deserialize_arrays(self._mail[sender]) for sender in sorted(self._mail)
        )

    def tell(self, **values: np.ndarray) -> Iterator[Arrays]:
        """Build one message per block to send the per-vertex `values` along all edges."""
        return (
            {name: array[route] for name, array in values.items()}
            for route in self.routes
        )

    def heard(self, *names: str) -> list[np.ndarray]:
        """Return the received values for each of `names`, with one entry per incoming edge."""
        parts = [
            [message[name][senders] for name in names]
            for message, (senders, _) in zip(self.mail(), self.inbound(), strict=True)
        ]
        return [np.concatenate(values) for values in zip(*parts, strict=True)]


# A step returns one message per destination block, in block order, or None.
Step = Callable[[Block], Iterable[Arrays] | None]


class Blocks:
    """(src, dst) edges with an optional `weight`, partitioned by the block of `dst` and cached.

    Set `symmetric` if the edges include both directions; a row with a null `src` then adds only a
    vertex. `work` is the cost of a step, measured in edges carrying one value each; pass it when
    it exceeds the edge count. Lost cache blocks are recomputed from the edge table, and state is
    staged. Use as a context manager.
    """

    def __init__(
        self, edges: DataFrame, symmetric: bool = False, work: int | None = None
    ):
        self._spark = spark = edges.sparkSession
        ship_library(spark)
        work = edges.count() if work is None else work
        parallelism = min(
            spark.sparkContext.defaultParallelism, work // _MIN_EDGES_PER_TASK
        )
        min_blocks = math.ceil(work / int(spark.conf.get(EDGES_PER_BLOCK, "2000000")))
        self._count = max(parallelism, min_blocks, 2)
        self._session = clone_session(
            spark, {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(self._count)}
        )
        self._layout = self._placed(
            self._laid_out(edges, symmetric)
        ).sortWithinPartitions("block")

    def __enter__(self) -> "Blocks":
        self._layout.persist().count()
        return self

    def __exit__(self, *error: object) -> None:
        self._layout.unpersist()

    def blank(self) -> DataFrame:
        """Return an empty state for every block."""
        return self._session.range(0, self._count, 1, 1).select(
            col("id").cast("int").alias("block"),
            lit(_STATE_SENDER_ID).alias("sender"),
            lit(_serialize_arrays({})).alias("data"),
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack the numeric columns of `df` into block state, partitioned and sorted by `id`."""

        def pack_block(table: pa.Table) -> pa.Table:
            block_id, table = table["block"][0].as_py(), table.filter(
                table["id"].is_valid()
            ).sort_by("id")
            state = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name != "block"
            }
            return _build_message_table(block_id, state, [])

        grouped = self._with_blocks(df).groupBy("block")
        return Staged(
            grouped.applyInArrow(pack_block, _MESSAGE_SCHEMA), read_in=self._session
        ).rows

    def advance(
        self, state: DataFrame, *steps: Step, measures: Sequence[str] = ()
    ) -> Staged:
        """Run `steps` in order, then stage the resulting state and messages.

        The last step's `measures` are summed across blocks. If `state` is a union of several
        states, their arrays are merged.
        """
        for step in steps[:-1]:
            state = self._after(state, step, ())
        state = self._after(state, steps[-1], measures)
        return Staged(state, **{name: F.sum(name) for name in measures})

    def move(self, state: DataFrame, *steps: Step) -> Staged:
        """Run `steps`, then repartition a symmetric graph by each vertex's `home` block.

        The second-to-last step must send each vertex's `id` and `home`, and the last must send
        nothing. Every state array must then have one entry per vertex. State moves with the
        vertices, but edge weights are dropped. Keep the result while the blocks are in use.
        """
        count = self._count
        for step in (*steps[:-1], partial(_send_to_assigned_blocks, last=steps[-1])):
            state = self._after(state, step, ())
        grouped = self._placed(state).groupBy("block")
        schema = f"{_LAYOUT_SCHEMA}, sender INT, data BINARY"
        moved = Staged(
            grouped.applyInArrow(lambda inbox: _assemble_block(inbox, count), schema)
        )
        self._layout.unpersist()
        self._layout = self._placed(
            moved.rows.drop("sender", "data")
        ).sortWithinPartitions("block")
        self._layout.persist().count()
        return moved

    def unpack(self, staged: Staged, schema: str, *steps: Step) -> DataFrame:
        """Unpack block state into one row per vertex, in the Spark session of the input edges.

        `schema` selects from `id` and the state arrays. Any `steps` run first, without staging
        their intermediate state.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack_block(inbox: pa.Table, layout: pa.Table) -> pa.Table:
            block = Block(layout, inbox)
            if steps:
                steps[-1](block)
            columns = {"id": block.ids} | block.state
            return pa.table(
                {name: _to_arrow_column(columns[name]) for name in arrow_schema.names}
            ).cast(arrow_schema)

        state = (
            staged.rows
            if steps
            else staged.rows.where(col("sender") == _STATE_SENDER_ID)
        )
        for step in steps[:-1]:
            state = self._after(state, step, ())
        return Staged(
            self._in_blocks(state, unpack_block, schema), read_in=self._spark
        ).rows

    def _after(
        self, state: DataFrame, step: Step, measures: Sequence[str]
    ) -> DataFrame:
        def run_step(inbox: pa.Table, layout: pa.Table) -> pa.Table:
            block = Block(layout, inbox)
            messages = [_serialize_arrays(message) for message in step(block) or ()]
            outbox = _build_message_table(
                layout["block"][0].as_py(), block.state, messages
            )
            for name in measures:
                values = [Decimal(int(block.measures[name])), *[None] * len(messages)]
                outbox = outbox.append_column(name, pa.array(values, pa.decimal128(38)))
            return outbox

        schema = ", ".join(
            [_MESSAGE_SCHEMA, *(f"{name} DECIMAL(38, 0)" for name in measures)]
        )
        return self._in_blocks(state, run_step, schema)

    def _in_blocks(self, state: DataFrame, func: Callable, schema: str) -> DataFrame:
        grouped = self._placed(state.select("block", "sender", "data")).groupBy("block")
        return grouped.cogroup(self._layout.groupBy("block")).applyInArrow(func, schema)

    def _laid_out(self, edges: DataFrame, symmetric: bool) -> DataFrame:
        count = self._count
        endpoint_dfs = [edges.withColumnRenamed("dst", "id")]
        if not symmetric:
            outbound = edges.select(
                col("src").alias("id"), self._block_of("dst").alias("peer")
            )
            endpoint_dfs.append(outbound)
        endpoints = self._with_blocks(union_all(endpoint_dfs))
        peer = when(col("src").isNotNull(), self._block_of("src"))
        peer = peer if symmetric else coalesce(peer, "peer")
        grouped = self._placed(endpoints).withColumn("peer", peer).groupBy("block")
        return grouped.applyInArrow(
            lambda table: _layout(table, count, symmetric), _LAYOUT_SCHEMA
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the `block` of each `id`, plus a null-id row per block so that none is missing."""
        placeholders = self._spark.range(0, self._count, 1, 1).selectExpr(
            "int(id) AS block"
        )
        return union_all([df.withColumn("block", self._block_of("id")), placeholders])

    def _block_of(self, id_col: str) -> Column:
        return pmod(xxhash64(col(id_col).cast("bigint")), lit(self._count)).cast("int")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, "block")


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def compute_list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_entries(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths of the `selected` lists and the flat indices of their entries."""
    lengths = offsets[selected + 1] - offsets[selected]
    indices = np.repeat(offsets[selected] - compute_list_offsets(lengths)[:-1], lengths)
    indices += np.arange(len(indices))
    return lengths.astype(np.int32), indices


def compute_xxh64(values: np.ndarray, seeds: np.ndarray | int = 42) -> np.ndarray:
    """Return the unsigned XXH64 hash of each 64-bit integer."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXH64_PRIMES)
    lane = values.astype(np.uint64) * prime2
    acc = (np.atleast_1d(seeds).astype(np.uint64) + prime5 + 8) ^ (
        lane << 31 | lane >> 33
    ) * prime1
    acc = (acc << 27 | acc >> 37) * prime1 + prime4
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return acc ^ acc >> 32


def _layout(table: pa.Table, count: int, symmetric: bool) -> pa.Table:
    """Build a block's layout row. Routes are sorted by id so sender and receiver indices match."""
    block_id = table["block"][:1]
    table = table.filter(table["id"].is_valid())
    ids, local_indices = np.unique(table["id"].to_numpy(), return_inverse=True)
    peers = table["peer"].fill_null(0).to_numpy().astype(np.int64)
    stride = max(len(ids), 1)
    is_inbound = table["src"].is_valid().to_numpy()
    keys = peers * stride + local_indices
    block_boundaries = np.arange(1, count) * stride

    routes = np.sort(keys[is_inbound if symmetric else ~is_inbound])
    routes = routes[find_run_starts(routes)]
    vertices = {
        "ids": ids.astype(np.int64),
        "routes": (routes % stride).astype(np.int32),
        "cuts": np.searchsorted(routes, block_boundaries),
    }

    order = np.flatnonzero(is_inbound)
    order = order[np.argsort(table["src"].drop_null().to_numpy())]
    order = order[np.argsort(keys[order], kind="stable")]
    split_points = np.searchsorted(keys[order], block_boundaries)
    sources = np.split(table["src"].take(order).to_numpy(), split_points)
    senders = np.concatenate(
        [np.unique(part, return_inverse=True)[1] for part in sources]
    )
    edges = {
        "senders": senders.astype(np.int32),
        "receivers": local_indices[order].astype(np.int32),
    }
    if "weight" in table.column_names:
        edges["weights"] = table["weight"].take(order).to_numpy()
    edges["cuts"] = split_points
    return pa.table(
        {
            "block": block_id,
            "vertices": [_serialize_arrays(vertices)],
            "edges": [_serialize_arrays(edges)],
        }
    )


def _send_to_assigned_blocks(block: Block, last: Step) -> Iterator[Arrays]:
    """Run the `last` step, then send each vertex with its state and edges to its `home` block."""
    last(block)
    sources, peers = block.heard("id", "home")
    assignments, vertex_state, block.state = block.state.pop("home"), block.state, {}
    vertex_order, edge_order = (
        np.argsort(key, kind="stable") for key in (assignments, block.receivers)
    )
    split_points = np.searchsorted(
        assignments[vertex_order], np.arange(1, len(block.routes))
    )
    offsets = compute_list_offsets(block.degrees)
    for selected in np.split(vertex_order, split_points):
        degrees, indices = get_list_entries(offsets, selected)
        edges = {
            "_src": sources[edge_order[indices], None],
            "_peer": peers[edge_order[indices], None],
        }
        vertices = {"_id": block.ids[selected], "_degree": degrees}
        yield edges | vertices | {
            name: values[selected] for name, values in vertex_state.items()
        }


def _assemble_block(inbox: pa.Table, count: int) -> pa.Table:
    """Build a single row with the layout and state of the vertices reassigned to a block."""
    parts = [
        _deserialize_arrays(data)
        for data in inbox.filter(pc.field("sender") != _STATE_SENDER_ID)["data"]
    ]
    state = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    ids, degrees, sources, peers = (
        state.pop(f"_{x}") for x in ("id", "degree", "src", "peer")
    )
    edges = {
        "id": np.repeat(ids, degrees),
        "src": sources.ravel(),
        "peer": peers.ravel(),
    }
    tables = map(pa.table, ({"block": inbox["block"][:1]}, {"id": ids}, edges))
    layout = _layout(
        pa.concat_tables(tables, promote_options="default"), count, symmetric=True
    )
    order = np.argsort(ids)
    state_row = _build_message_table(
        0, {name: values[order] for name, values in state.items()}, []
    )
    return layout.append_column("sender", state_row["sender"]).append_column(
        "data", state_row["data"]
    )


def _build_message_table(block: int, state: Arrays, messages: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "block": pa.array([block, *range(len(messages))], pa.int32()),
            "sender": pa.array(
                [_STATE_SENDER_ID, *[block] * len(messages)], pa.int32()
            ),
            "data": pa.array([_serialize_arrays(state), *messages], pa.binary()),
        }
    )


def _to_arrow_column(values: np.ndarray) -> np.ndarray | pa.Array:
    if values.ndim == 1:
        return values
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])


def _to_byte_planes(matrix: np.ndarray) -> pa.Array:
    """Group a matrix's bytes by byte position (byte stream split) to improve compression."""
    planes = matrix.ravel().view(np.uint8).reshape(-1, matrix.itemsize).T
    return _to_arrow_column(planes.ravel().view(matrix.dtype).reshape(matrix.shape))


def _decode_column(encoded: pa.Array) -> np.ndarray:
    if not pa.types.is_fixed_size_list(encoded.type):
        return encoded.to_numpy(zero_copy_only=False)
    planes = encoded.values.to_numpy()
    value_bytes = planes.view(np.uint8).reshape(planes.itemsize, -1).T
    return value_bytes.ravel().view(planes.dtype).reshape(-1, encoded.type.list_size)


def _serialize_arrays(arrays: Arrays) -> bytes:
    arrays = {
        name: x if np.ndim(x) == 1 else _to_byte_planes(x) for name, x in arrays.items()
    }
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(x)], x)
        for name, x in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(data: pa.Scalar) -> Arrays:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(data.as_buffer(), options=options).read_next_batch()
    return {name: _decode_column(batch[name].values) for name in batch.column_names}
