"""Diff two imports by node id. Both must use the same node registry."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tripleloom.operators.frames import totals, union_all
from tripleloom.plans.load_set import (
    NODE_OUTPUTS,
    PAGE_LAYOUT,
    RELATIONSHIP_LAYOUT,
    LoadSet,
)
from tripleloom.session import run_concurrently
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage

NODE_FOLDERS = {"insert": "inserted", "update": "updated", "delete": "deleted"}
RELATIONSHIP_FOLDERS = {"create": "creates", "delete": "deletes"}
_NODE_KEY = ["label", "uri", "id"]


def diff_nodes(before: LoadSet, after: LoadSet) -> DataFrame:
    """Return the latest (label, uri, id, action, wiki_url, title) for nodes in either import."""

    def read_nodes(load_set: LoadSet, alias: str) -> DataFrame:
        nodes = union_all(map(load_set.read, NODE_OUTPUTS))
        return nodes.select(*_NODE_KEY, struct("wiki_url", "title").alias(alias))

    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") == col("new"), "keep")
        .otherwise("update")
    )
    joined = read_nodes(before, "old").join(read_nodes(after, "new"), _NODE_KEY, "full")
    latest = joined.select(
        *_NODE_KEY, action.alias("action"), coalesce("new", "old").alias("latest")
    )
    return latest.select(*_NODE_KEY, "action", "latest.*")


def diff_relationships(before: LoadSet, after: LoadSet) -> DataFrame:
    """Return distinct (start_id, end_id, type, action) for relationships in only one import."""
    relationships = union_all(
        load_set.relationships().withColumn("is_after", lit(is_after))
        for load_set, is_after in ((before, False), (after, True))
    )
    # Boolean flags allow hash aggregation. Aggregating strings would sort both imports twice.
    presence = relationships.groupBy("start_id", "end_id", "type").agg(
        bool_and("is_after").alias("only_after"), bool_or("is_after").alias("is_after")
    )
    action = expr("if(is_after, 'create', 'delete') AS action")
    return presence.filter("only_after = is_after").select(
        "start_id", "end_id", "type", action
    )


def write_changes(before: LoadSet, after: LoadSet, output_dir: str) -> DataFrame:
    """Write one TSV directory per action under `output_dir`, and return the `diff_nodes` result."""
    spark = after.spark
    Files(spark).require_absent([output_dir])
    nodes, relationships = run_concurrently(
        spark,
        lambda: stage(diff_nodes(before, after)),
        lambda: stage(diff_relationships(before, after)),
    )
    writes = (
        partial(
            layout.write, df.filter(col("action") == action), f"{output_dir}/{subdir}"
        )
        for df, layout, subdirs in (
            (nodes, PAGE_LAYOUT.renamed(after.headings), NODE_FOLDERS),
            (
                relationships,
                RELATIONSHIP_LAYOUT.renamed(after.headings),
                RELATIONSHIP_FOLDERS,
            ),
        )
        for action, subdir in subdirs.items()
    )
    run_concurrently(spark, *writes)
    return nodes


def summarize_changes(
    nodes: DataFrame, before: LoadSet, after: LoadSet, registry: DataFrame
) -> DataFrame:
    """Add the original `registry` id and before/after relationship counts to `diff_nodes` rows."""

    def explode_endpoints(load_set: LoadSet, count_column: str) -> DataFrame:
        endpoint_ids = "explode(array(start_id, end_id)) AS id"
        return load_set.relationships().selectExpr(endpoint_ids, f"1 AS {count_column}")

    registered = registry.selectExpr("node_id AS id", "node_id AS registry_id")
    counts = totals(
        "id",
        explode_endpoints(before, "rels_before"),
        explode_endpoints(after, "rels_after"),
    )
    return (
        nodes.join(registered, "id", "left")
        .join(counts, "id", "left")
        .fillna(0, counts.columns)
        .select(*_NODE_KEY, "registry_id", "action", "rels_before", "rels_after")
    )
