"""Row numbering and lag/lead lookups for groups too large for a single task.

A window function sends an entire group to one task. These operators use range partitioning instead,
which splits a large group across tasks, and derive row positions from the partition sizes.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class Numbered(NamedTuple):
    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> Numbered:
    """Add consecutive zero-based row numbers as `output_col`, ordered by `order_by`.

    The sorted rows are staged, so every consumer sees the same numbers. Numbering is deterministic
    if `order_by` has no ties. Only one row count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    staged = Staged(sorted_df, count=F.count("*"), last=F.max(output_col))
    count = staged.measured["count"]
    if not count or staged.measured["last"] == count - 1:
        return Numbered(staged.rows, count)

    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(staged.rows.groupBy(partition_id).count().collect())
    offsets = accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=0)
    row_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return Numbered(staged.rows.withColumn(output_col, row_offset + local_index), count)


def position_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    # Break ties by source partition so that many identical rows can span several range partitions.
    tagged = df.withColumn("_origin", spark_partition_id())
    numbered = add_row_numbers(
        tagged, [*group_by, *order_by, "_origin"], "position"
    ).rows.drop("_origin")
    group_stats = numbered.groupBy(*group_by).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    joined = salted_join(numbered, group_stats, group_by)
    return joined.withColumn("position", col("position") - col("_first")).drop("_first")


def with_neighbour(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    offset: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns from the row `offset` positions ahead in the same group, like `lag` and `lead`.

    `columns` maps output names to source columns. `order_by` must have no ties within a group.
    """
    numbered = add_row_numbers(
        df, [xxhash64(group_by), group_by, *order_by], "_place"
    ).rows
    neighbours = numbered.select(
        (col("_place") - offset).alias("_place"),
        group_by,
        *(col(source).alias(name) for name, source in columns.items()),
    )
    return numbered.join(neighbours, ["_place", group_by], "left").drop("_place")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their one-based `position`.

    Spark applies the limit in each task before the shuffle, so a hot group does not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows with a one-based `position`. Each task keeps at most `count`."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))
