"""Helpers for combining and aggregating DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, zeroifnull

from tripleloom.operators.sizes import fixed_partitions

_TASKS_PER_GROUP = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def totals(key: str, *counts: DataFrame) -> DataFrame:
    """Sum all non-key columns of `counts` by `key`, using 0 where a DataFrame lacks that key.

    This acts as a full outer join of all the DataFrames at the cost of a single aggregation.
    """
    df = union_all(counts)
    sums = (
        zeroifnull(F.sum(column)).alias(column)
        for column in df.columns
        if column != key
    )
    return df.groupBy(key).agg(*sums)


def totals_for(key: str, values: Iterable[str | int], *counts: DataFrame) -> DataFrame:
    """Compute `totals`, including a row for each of `values` even if it has no counts."""
    one_row = counts[0].sparkSession.range(0, 1, 1, 1)
    return totals(key, one_row.select(explode(lit(list(values))).alias(key)), *counts)


def count_distinct_row_occurrences(df: DataFrame, memory_factor: int = 8) -> DataFrame:
    """Return each distinct row with its `count`, for a stored table with few duplicates.

    Map-side aggregation would save little and hold an entire input split in memory, so the rows
    are repartitioned first, with a partition count that scales with the table. `memory_factor` is
    the ratio of in-memory size to stored size.
    """
    n_partitions = fixed_partitions(df, memory_factor)
    return df.repartition(n_partitions, *df.columns).groupBy(df.columns).count()


def task_group() -> Column:
    """Return a grouping key for partial sketch merges, so that no single task merges them all."""
    return expr(f"spark_partition_id() div {_TASKS_PER_GROUP} AS task_group")
