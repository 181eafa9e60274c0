"""Helpers for running this package's Arrow functions in Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripleloom.llm.arrays import slices
from tripleloom.shipping import ship_library

# Approximate amount of text processed at a time. Intermediate arrays are about 30 times as large.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array) -> list[slice]:
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the total size of `text` in each."""
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., Mapping[str, Any]],
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `func` receives `inputs` as Arrow arrays, sliced by the byte size of the first, and returns the
    new columns keyed by name. All other columns stay in the JVM.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply_func(arrays: list[pa.Array]) -> pa.StructArray:
        columns = func(*arrays)
        typed_arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    @arrow_udf(return_type)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        chunks = text_slices(arrays[0])
        return pa.concat_arrays(
            [apply_func([arr[chunk] for arr in arrays]) for chunk in chunks]
        )

    # The `inline` generator stops Catalyst from duplicating the UDF in each filter on its result.
    replaced = {name.lower() for name in return_type.names}
    passthrough = (
        f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in replaced
    )
    return df.select(*passthrough, inline(array(compute_columns(*inputs))))
