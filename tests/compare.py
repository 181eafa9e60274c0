"""Helpers for order-insensitive row comparison and for computing expected results in DuckDB."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.definitions import definition
from tripleloom.vocabulary import DUMPS, REDIRECTS


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in (*DUMPS, REDIRECTS, "change_feed", "node_registry"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(definition(name)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted by value with nulls last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = (tuple(map(_normalize_value, row)) for row in result)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return value.timestamp() if isinstance(value, datetime) else value


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )
    assert len(actual) == len(expected)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-12, abs=1e-18)
        if isinstance(value, float)
        else value
    )


def read_part_lines(output_dir: Path) -> list[str]:
    """Return the lines of all `part-*` files, concatenated in filename order."""
    text = b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()
    assert text.endswith("\n")
    return text.split("\n")[:-1]
