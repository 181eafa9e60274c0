"""Exact top-k inner product search, using one KD-tree per shard of the vectors.

Each query first searches its home shard. The k-th best score there becomes a lower bound for all
other shards, pruning each tree from the root and admitting only better rows. A task processes one
tile (a shard and a block of queries), so neither side is broadcast or has to fit on one machine.

Bounding-box pruning works well up to about ten dimensions, or on clustered vectors. Beyond that,
most leaves are scanned and the search costs about as much as a full matrix multiplication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    isnan,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tripleloom.llm.arrays import Ragged
from tripleloom.llm.kd_tree import INT64_MAX, NO_SCORE, TopK, KDTree
from tripleloom.operators.ordering import top_per_group
from tripleloom.session import shuffle_partitions
from tripleloom.shipping import ship_library
from tripleloom.sources.scratch import Staged, stage

_MAX_EXACT_FLOAT_INT = 2**53
_MIN_LEAVES_PER_SHARD = 8
_TILE_COLUMNS = ["shard", "block"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if any is null or not finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    leaf_size: int = 128,
    shard_size: int = 1 << 16,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs contain (vec_id, vector), with integer vectors such as those from `quantize`. A
    query skips the candidate with its own id, and ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the smallest vector.
    Short or empty vectors are zero-padded, and scores are clamped to the 64-bit range. Other
    columns are ignored; if either input is empty, so is the result. The three size parameters
    bound memory per task and do not affect the result.
    """
    if min(k, leaf_size, shard_size, block_size) < 1:
        raise ValueError("k and the sizes must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    candidate_df, n_candidates = _stage_valid_vectors(candidates)
    query_df, n_queries = _stage_valid_vectors(queries)
    parallelism = min(
        shuffle_partitions(spark), n_candidates // (_MIN_LEAVES_PER_SHARD * leaf_size)
    )
    n_shards = max(math.ceil(n_candidates / shard_size), parallelism, 1)
    candidate_df = candidate_df.withColumn(
        "shard", _hash_partition_id("shard", n_shards)
    )
    query_df = query_df.withColumn("home", _hash_partition_id("shard", n_shards))

    def search_shards(probes: DataFrame, n_blocks: int) -> DataFrame:
        # Tiles are compute-heavy for their size, so their partitions must not be coalesced.
        n_tasks = min(n_shards * n_blocks * 4, shuffle_partitions(spark))
        left = probes.withColumn(
            "block", _hash_partition_id("block", n_blocks)
        ).repartition(n_tasks, *_TILE_COLUMNS)
        right = candidate_df.withColumn(
            "block", _explode_partition_ids(n_blocks)
        ).repartition(n_tasks, *_TILE_COLUMNS)
        return (
            left.groupBy(_TILE_COLUMNS)
            .cogroup(right.groupBy(_TILE_COLUMNS))
            .applyInArrow(
                lambda block, shard: _search_tile(block, shard, k, leaf_size),
                "query_id long, vec_id long, score long",
            )
        )

    home_probes = query_df.withColumns(
        {"shard": col("home"), **_lower_bound_columns(lit(None), lit(None))}
    )
    home_matches = stage(
        search_shards(home_probes, n_queries // (n_shards * block_size) + 1)
    )
    lower_bounds = (
        home_matches.groupBy(col("query_id").alias("vec_id"))
        .agg(
            count("*").alias("found"), expr("min(struct(score, ~vec_id AS id)) AS last")
        )
        .filter(col("found") == k)
    )
    remaining_probes = (
        query_df.join(lower_bounds, "vec_id", "left")
        .withColumns(_lower_bound_columns(col("last.score"), expr("~last.id")))
        .withColumn("shard", _explode_partition_ids(n_shards))
        .filter("shard <> home")
        .drop("found", "last")
    )
    matches = home_matches.unionByName(
        search_shards(remaining_probes, n_queries // block_size + 1)
    )
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _stage_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    staged = Staged(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), n=count("*")
    )
    return staged.rows, staged.measured["n"]


def _hash_partition_id(salt: str, n_partitions: int) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _lower_bound_columns(score: Column, vec_id: Column) -> dict[str, Column]:
    return {
        "floor_score": coalesce(score, lit(NO_SCORE)),
        "floor_id": coalesce(vec_id, lit(-INT64_MAX - 1)),
    }


def _search_tile(block: pa.Table, shard: pa.Table, k: int, leaf_size: int) -> pa.Table:
    """Return up to `k` best rows of the shard per query that rank above its lower bound."""
    query_ids, bound_scores, bound_ids = (
        block[name].to_numpy() for name in ("vec_id", "floor_score", "floor_id")
    )
    top_k = TopK(bound_scores, bound_ids, k)
    if block.num_rows and shard.num_rows:
        queries, vectors = _to_matrices(block["vector"], shard["vector"])
        KDTree(shard["vec_id"].to_numpy(), vectors, leaf_size).search(
            query_ids, queries, top_k
        )
    is_hit = (top_k.scores != bound_scores[:, None]) | (top_k.ids != bound_ids[:, None])
    hit_query_ids = query_ids[np.nonzero(is_hit)[0]]
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": top_k.ids[is_hit],
            "score": top_k.scores[is_hit],
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert columns to matrices of equal width, in a dtype that keeps inner products exact."""
    arrays = [Ragged.of_lists(column.combine_chunks()) for column in columns]
    width = max(int(arr.lengths.max(initial=1)) for arr in arrays)
    max_score = width * math.prod(
        np.abs(arr.values.astype(float)).max(initial=1) for arr in arrays
    )
    matrices = []
    for arr in arrays:
        matrix = np.zeros((len(arr.lengths), width), np.int64)
        matrix[np.arange(width) < arr.lengths[:, None]] = arr.values
        matrices.append(
            matrix.astype(float if max_score < _MAX_EXACT_FLOAT_INT else object)
        )
    return matrices
