"""Estimate DataFrame sizes from query plan statistics, without running a Spark job."""

import math

from pyspark.sql import DataFrame

from tripleloom.session import shuffle_partitions

_MIN_PARTITION_BYTES = 128 << 10
_MAX_PARTITION_BYTES = 64 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources `df` reads. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` fits Spark's auto-broadcast threshold, so that a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def fixed_partitions(df: DataFrame, size_factor: int = 1) -> int:
    """Choose a partition count for stages that adaptive query execution (AQE) cannot resize.

    Uses the session's shuffle partition count, adjusted to keep partitions within the size bounds
    for a data volume of `size_factor` times the input size.
    """
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    if (size := size_factor * input_bytes(df)) >= size_factor * unknown_size:
        return shuffle_partitions(df.sparkSession)
    capped_count = min(
        shuffle_partitions(df.sparkSession), math.ceil(size / _MIN_PARTITION_BYTES)
    )
    return max(capped_count, math.ceil(size / _MAX_PARTITION_BYTES), 2)
