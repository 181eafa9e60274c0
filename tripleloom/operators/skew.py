"""Salted joins for skewed join keys.

One page can receive a third of all links, and a plain join sends them all to one task. These joins
first detect the hot keys, then split each into a grid of tiles: a left row is replicated across one
grid row and a right row across one grid column, so every pair of rows matches in exactly one tile.
Other keys use a single tile and are not replicated. The result is the same as a plain join.

Two session settings control this:

* `spark.tripleloom.skew.rowsPerTile`: the number of joined rows above which a key is split.
* `spark.tripleloom.skew.minInputBytes`: inputs smaller than this skip hot key detection.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, StringType, TimestampType

from tripleloom.operators.sizes import is_broadcastable, input_bytes
from tripleloom.session import shuffle_partitions
from tripleloom.sources.scratch import stage

ROWS_PER_TILE = "spark.tripleloom.skew.rowsPerTile"
MIN_INPUT_BYTES = "spark.tripleloom.skew.minInputBytes"

# Caps the broadcast table of hot keys. A key beyond the cap accounts for at most 1 / MAX_HOT_KEYS
# of the work and is joined without salting.
MAX_HOT_KEYS = 10_000
# Tiles are hash partitioned, which is balanced only if there are many more tiles than partitions.
_TILES_PER_PARTITION = 16
_SAMPLED_ROWS_PER_TILE = 200
_TILE = "_tile"
_EXACT_TYPES = (BooleanType, IntegralType, StringType, TimestampType)

# Returns roughly the given fraction of rows, more cheaply than computing all rows and sampling.
Sampler = Callable[[float], DataFrame]


def rows_per_tile(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TILE, "250000"))


def _is_large(rows: DataFrame) -> bool:
    return input_bytes(rows) >= int(
        rows.sparkSession.conf.get(MIN_INPUT_BYTES, str(8 << 20))
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


@dataclass(frozen=True)
class Tiling:
    """Salting plan that splits hot values of `keys` into tiles. `grids` is None if none are hot."""

    keys: list[str]
    grids: DataFrame | None = None

    @classmethod
    def for_lookup(cls, rows: DataFrame, on: str | Sequence[str]) -> "Tiling":
        """Build a tiling of the frequent keys in `rows`, for lookups with few rows per key."""
        keys = _as_list(on)
        return (
            cls.from_sample(_sample_keys(rows, keys), keys)
            if _is_large(rows)
            else cls(keys)
        )

    @classmethod
    def for_pairs(
        cls, left: DataFrame, right: DataFrame, on: str | Sequence[str]
    ) -> "Tiling":
        """Build a tiling of the keys with a large join output, whichever side is skewed."""
        keys = _as_list(on)
        tagged_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
            right.select(*keys, lit(False).alias("_is_left"))
        )
        sizes = tagged_keys.groupBy(keys).agg(
            count_if("_is_left").alias("_left"),
            count_if(~col("_is_left")).alias("_right"),
        )
        return cls._from_sizes(sizes, keys)

    @classmethod
    def from_sample(cls, sample: DataFrame, keys: list[str]) -> "Tiling":
        """Like `for_lookup`, but from a sample in which each row represents `_weight` rows."""
        sizes = sample.groupBy(keys).agg(
            F.sum("_weight").alias("_left"), lit(1).alias("_right")
        )
        return cls._from_sizes(sizes, keys)

    @classmethod
    def _from_sizes(cls, sizes: DataFrame, keys: list[str]) -> "Tiling":
        spark = sizes.sparkSession
        # Unmatched rows produce no pairs, but would still be shuffled to a single task.
        n_left = expr("greatest(_left, 1D)")
        n_right = expr("greatest(_right, 1D)")
        max_tiles = _TILES_PER_PARTITION * shuffle_partitions(spark)
        n_tiles = least(ceil(n_left * n_right / rows_per_tile(spark)), lit(max_tiles))
        # Square tiles minimize row replication.
        width = greatest(
            least(floor(sqrt(n_tiles * n_right / n_left)), n_tiles), lit(1)
        )
        grids = (
            sizes.filter(n_tiles > 1)
            .orderBy((n_left * n_right).desc())
            .limit(MAX_HOT_KEYS)
            .select(
                *(col(key).alias(f"_hot_{key}") for key in keys),
                ceil(n_tiles / width).alias("_height"),
                width.alias("_width"),
            )
        )
        hot_keys = pa.Table.from_pylist(
            [row.asDict(recursive=True) for row in grids.collect()]
        )
        return cls(
            keys,
            (
                spark.createDataFrame(hot_keys, grids.schema)
                if hot_keys.num_rows
                else None
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.grids is None else [*self.keys, _TILE]

    def left(self, rows: DataFrame) -> DataFrame:
        """Replicate each input row to every tile in one row of its key's grid."""
        first_tile = self._pick(rows, col("_height")) * col("_width")
        return self._place(rows, sequence(first_tile, first_tile + col("_width") - 1))

    def right(self, rows: DataFrame) -> DataFrame:
        """Replicate each input row to every tile in one column of its key's grid."""
        first_tile = self._pick(rows, col("_width"))
        return self._place(
            rows, sequence(first_tile, expr("_height * _width - 1"), "_width")
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if self.grids is None:
            return left.join(right, self.keys, how)
        return self.left(left).join(self.right(right), self.join_keys, how).drop(_TILE)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and tile, so partial aggregation by key combines each tile's rows."""
        return self.left(rows).repartition(*self.join_keys).drop(_TILE)

    def _pick(self, rows: DataFrame, n_buckets: Column) -> Column:
        """A number below `choices` that spreads even identical rows, by their partition.

        It must be the same when a lost task runs again. So it ignores floats and collections,
        whose last bits and order depend on the order in which a shuffle delivered their parts.
        """
        exact_cols = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        )
        salt = xxhash64(
            spark_partition_id(), *(c for c in exact_cols if c not in self.keys)
        )
        return pmod(salt, n_buckets)

    def _place(self, rows: DataFrame, tile_ids: Column) -> DataFrame:
        if self.grids is None:
            return rows
        is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        with_grids = rows.join(broadcast(self.grids), is_hot, "left")
        tile_ids = when(col("_height").isNotNull(), tile_ids).otherwise(
            expr("array(0L)")
        )
        return with_grids.select(*rows.columns, explode(tile_ids).alias(_TILE))


def _sample_keys(
    rows: DataFrame, keys: Sequence[str], sample: Sampler | None = None
) -> DataFrame:
    """Sample keys to estimate hot key sizes. This affects partitioning, never the join result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TILE / rows_per_tile(rows.sparkSession))
    sampled = sample(fraction) if sample else rows.sample(fraction, seed=0)
    return sampled.select(*keys, lit(1 / fraction).alias("_weight"))


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` table with few rows per key.

    `how` must be inner, left, left_semi or left_anti.
    """
    if _is_large(rows) and not is_broadcastable(lookup):
        return Tiling.for_lookup(rows, on).join(rows, lookup, how)
    return rows.join(lookup, _as_list(on), how)


def salted_joins(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    sample: Sampler | None = None,
) -> DataFrame:
    """Apply one `salted_join` per join key in `lookups`, detecting all hot keys in one pass."""
    is_large = _is_large(rows)
    shuffle_keys = [
        key
        for key, lookup in lookups.items()
        if is_large and not is_broadcastable(lookup)
    ]
    key_sample = (
        stage(_sample_keys(rows, shuffle_keys, sample)) if shuffle_keys else None
    )
    for key, lookup in lookups.items():
        tiling = (
            Tiling.from_sample(key_sample, [key])
            if key in shuffle_keys
            else Tiling([key])
        )
        rows = tiling.join(rows, lookup, how)
    return rows


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join whose keys may be skewed on both sides."""
    tiling = Tiling.for_pairs(left, right, on)
    if tiling.grids is None:
        return left.join(right, tiling.keys)
    # Tiles have small inputs but large outputs. A fixed partition count prevents adaptive query
    # execution from coalescing them based on input size.
    salted = tiling.left(left).repartition(
        shuffle_partitions(left.sparkSession), *tiling.join_keys
    )
    return salted.join(tiling.right(right).hint("merge"), tiling.join_keys).drop(_TILE)
