"""The node registry, which keeps node ids stable across releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, min_by, now, when

from tripleloom.operators.ordering import add_row_numbers
from tripleloom.session import run_concurrently
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import NODE_LABELS

REGISTRY_SCHEMA = "node_id BIGINT, label STRING, uri STRING, loaded_at TIMESTAMP"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def update_registry(
    registry: DataFrame, nodes: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert current `nodes` (label, uri); write `registry` and `quarantine` under `output_dir`.

    A node with duplicate entries keeps its smallest id. New nodes get ids above any previously
    assigned, and removed nodes stay registered. Returns (label, uri, status, registry_id, id).
    """
    spark = registry.sparkSession
    registry_path = f"{output_dir}/registry"
    quarantine_path = f"{output_dir}/quarantine"
    Files(spark).require_absent([registry_path, quarantine_path])
    node_id = col("node_id")
    registry_id = col("registry_id")
    is_valid = col("uri").isNotNull() & col("label").isin(*NODE_LABELS)
    entries = registry.filter(is_valid).unionByName(nodes, allowMissingColumns=True)
    matched = entries.groupBy("label", "uri").agg(
        F.min(node_id).alias("registry_id"),
        min_by("loaded_at", node_id).alias("loaded_at"),
        bool_or(node_id.isNull()).alias("current"),
    )
    matched, max_id = run_concurrently(
        spark,
        partial(stage, matched),
        lambda: registry.agg(greatest(F.max(node_id), lit(-1))).first()[0],
    )
    unregistered = add_row_numbers(
        matched.filter(registry_id.isNull()), ["label", "uri"], "id"
    )
    new_nodes = unregistered.rows.withColumns(
        {"id": col("id") + max_id + 1, "status": lit("new"), "loaded_at": now()}
    )
    existing_nodes = matched.filter(registry_id.isNotNull()).withColumns(
        {"id": registry_id, "status": when(col("current"), "kept").otherwise("retired")}
    )
    assigned = existing_nodes.unionByName(new_nodes)

    rejected = registry.join(
        existing_nodes.select(registry_id.alias("node_id")), "node_id", "left_anti"
    )
    reason = when(is_valid, "duplicate").otherwise("unusable")
    updated = assigned.select(col("id").alias("node_id"), "label", "uri", "loaded_at")
    if not unregistered.count:
        # Reserve the max id with a placeholder row so that a later run cannot reassign it.
        reserved = rejected.filter(node_id == max_id).select(node_id)
        updated = updated.unionByName(reserved, allowMissingColumns=True)
    run_concurrently(
        spark,
        partial(updated.write.parquet, registry_path),
        partial(rejected.withColumn("reason", reason).write.parquet, quarantine_path),
    )
    return assigned.select("label", "uri", "status", "registry_id", "id")
