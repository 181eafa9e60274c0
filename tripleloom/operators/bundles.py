"""Partition integer rows into bundles, each processed as arrays by a single task.

Spark shuffles compressed columnar slices for each bundle instead of individual rows. This reduces
narrow rows to a third of their size and leaves almost nothing to sort or spill.

`spark.tripleloom.bundles.rowsPerBundle` sets the bundle size. Rows with the same key go to the
same bundle, so callers must pre-aggregate or truncate hot keys before the shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.algorithms.blocks import (
    compute_xxh64,
    compute_list_offsets,
    find_run_starts,
)
from tripleloom.operators.frames import union_all
from tripleloom.shipping import ship_library

ROWS_PER_BUNDLE = "spark.tripleloom.bundles.rowsPerBundle"
_MIN_ROWS_PER_TASK = 50_000
_ROWS_PER_CHUNK = 1 << 20
_SLICE_SCHEMA = "bundle INT, name STRING, length BIGINT, data BINARY"
_SLICE_ARROW_SCHEMA = pa.schema(
    {
        "bundle": pa.int32(),
        "name": pa.string(),
        "length": pa.int64(),
        "data": pa.binary(),
    }
)

# A task-local table, stored as a matrix of shape (n_columns, n_rows).
Columns = np.ndarray


class Bundle:
    """The compressed slices shuffled to one bundle."""

    def __init__(self, slices: pa.Table):
        self.number = slices["bundle"][0].as_py()
        self._slices = slices

    def table(self, name: str, width: int) -> Columns:
        """Decompress table `name` and sort by its first column, keeping each slice's row order."""
        table_slices = self._slices.filter(pc.field("name") == name)
        parts = [np.empty((width, 0), np.int64)]
        for length, data in zip(
            table_slices["length"].to_pylist(), table_slices["data"], strict=True
        ):
            parts.append(_decompress_columns(data.as_buffer(), width, length))
        columns = np.hstack(parts)
        return columns[:, np.argsort(columns[0], kind="stable")]


class Bundles:
    """A hash partitioner with enough bundles for `n_rows` rows."""

    def __init__(self, spark: SparkSession, n_rows: float):
        ship_library(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, int(n_rows) // _MIN_ROWS_PER_TASK
        )
        min_bundles = math.ceil(
            n_rows / int(spark.conf.get(ROWS_PER_BUNDLE, "1000000"))
        )
        self.count = max(parallelism, min_bundles, 2)

    def slices(
        self, name: str, columns: Columns, targets: np.ndarray | None = None
    ) -> pa.Table:
        """Partition rows into one compressed slice per bundle. Runs inside a task.

        `targets` gives each row's bundle id and defaults to hash partitioning on the first column.
        """
        targets = self.of(columns[0]) if targets is None else targets
        order = np.lexsort((columns[0], targets))
        starts = find_run_starts(targets[order])
        parts = np.split(order, starts)[1:]
        data = [_compress_columns(columns[:, part]) for part in parts]
        fields = [
            targets[order[starts]].tolist(),
            [name] * len(parts),
            list(map(len, parts)),
            data,
        ]
        return pa.table(fields, schema=_SLICE_ARROW_SCHEMA)

    def of(self, *keys: np.ndarray) -> np.ndarray:
        """Return each row's bundle id by hashing its `keys`."""
        hashes = 0
        for key in keys:
            hashes = compute_xxh64(key, hashes)
        return (hashes % self.count).astype(np.int32)

    def deal(
        self,
        name: str,
        df: DataFrame,
        combiner: Callable[[Columns], Columns] | None = None,
    ) -> DataFrame:
        """Partition `df`, which must not contain nulls, into slices by its first column.

        If given, `combiner` reduces each chunk on the map side before it is sliced.
        """

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                yield from self.slices(
                    name, combiner(chunk) if combiner else chunk
                ).to_batches()

        names = [f"_{i}" for i in range(len(df.columns))]
        bigint_df = df.toDF(*names).select(
            *(col(column).cast("bigint") for column in names)
        )
        return bigint_df.mapInArrow(partition_batches, _SLICE_SCHEMA)

    def pass_on(
        self, func: Callable[[Bundle], Iterable[pa.Table]], *slice_dfs: DataFrame
    ) -> DataFrame:
        """Apply `func` to each bundle and return the slices it produces for the next shuffle."""

        def process_bundle(slices: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [_SLICE_ARROW_SCHEMA.empty_table(), *func(Bundle(slices))]
            )

        return self._apply(process_bundle, _SLICE_SCHEMA, slice_dfs)

    def rows(
        self,
        func: Callable[[Bundle], Iterable[np.ndarray]],
        schema: str,
        *slice_dfs: DataFrame,
    ) -> DataFrame:
        """Apply `func` to each bundle and return its output columns as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_bundle(slices: pa.Table) -> pa.Table:
            return pa.table(list(func(Bundle(slices))), arrow_schema.names).cast(
                arrow_schema
            )

        return self._apply(process_bundle, schema, slice_dfs)

    def _apply(
        self, func: Callable, schema: str, slice_dfs: Iterable[DataFrame]
    ) -> DataFrame:
        partitioned = union_all(slice_dfs).repartitionById(self.count, "bundle")
        return partitioned.groupBy("bundle").applyInArrow(func, schema)


def matches(
    keys: np.ndarray, sorted_keys: np.ndarray, max_matches: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join `keys` with `sorted_keys`, yielding the matching indices in bounded chunks.

    If given, `max_matches` limits each key to its first N matches.
    """
    starts = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - starts
    counts = counts if max_matches is None else np.minimum(counts, max_matches)
    offsets = compute_list_offsets(counts)
    for chunk in np.split(
        np.arange(len(keys)), find_run_starts(offsets[:-1] // _ROWS_PER_CHUNK)
    )[1:]:
        left = np.repeat(chunk, counts[chunk])
        yield left, starts[left] + np.arange(len(left)) + offsets[chunk[0]] - offsets[
            left
        ]


def pair_starts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal (`first`, `second`) pairs."""
    is_run_start = np.ones(len(first), bool)
    is_run_start[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(is_run_start)


def positions_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = find_run_starts(sorted_keys)
    return np.arange(len(sorted_keys)) - np.repeat(
        starts, np.diff(starts, append=len(sorted_keys))
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, length = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if (length := length + len(batch)) >= _ROWS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, length = [], 0
    if length:
        yield np.hstack(buffer)


def _compress_columns(columns: Columns) -> bytes:
    """Delta-encode the sorted first column, byte-shuffle all values and compress with zstd."""
    values = np.concatenate([np.diff(columns[0], prepend=0), *columns[1:]], dtype="<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_columns(data: pa.Buffer, width: int, length: int) -> Columns:
    byte_planes = np.frombuffer(
        pa.decompress(data, 8 * width * length, "zstd"), np.uint8
    )
    columns = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(width, length)
    np.cumsum(columns[0], out=columns[0])
    return columns
