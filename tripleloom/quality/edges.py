"""Relationship quality reports: graph statistics and edges dropped because a node is missing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    when,
    zeroifnull,
)

from tripleloom.functions.text import normalize_resource_name
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import task_group, totals_for, union_all
from tripleloom.operators.ordering import top_overall
from tripleloom.operators.relationships import ENDPOINT_COLUMNS, encode
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage
from tripleloom.vocabulary import (
    NODE_LABELS,
    PAGE_LINK,
    RELATIONSHIP_KINDS,
    RelationshipKind,
)


def summarize_graph(graph: KnowledgeGraph) -> DataFrame:
    """Return total, distinct and self-loop counts and node coverage per relationship kind."""
    node_counts = graph.node_counts(*NODE_LABELS)
    relationships = union_all(
        graph.relationships(kind).withColumn("kind", lit(index))
        for index, kind in enumerate(RELATIONSHIP_KINDS)
    )
    # Count each edge only at its start node (side 0) to avoid double counting.
    per_node = (
        relationships.groupBy("kind", "start_id", "end_id")
        .count()
        .selectExpr("*", "posexplode(array(start_id, end_id)) AS (side, id)")
        .groupBy("kind", "side", "id")
        .agg(
            expr("sum(count) FILTER (WHERE side = 0) AS rel_count"),
            expr("count_if(side = 0) AS distinct_rels"),
            expr(
                "sum(count) FILTER (WHERE side = 0 AND start_id = end_id) AS self_loops"
            ),
        )
        .withColumns({"starts_used": 1 - col("side"), "ends_used": col("side")})
        .drop("side", "id")
    )

    def lookup_by_kind(getter: Callable[[RelationshipKind], object]) -> Column:
        return lit([getter(kind) for kind in RELATIONSHIP_KINDS])[col("kind")]

    return totals_for("kind", range(len(RELATIONSHIP_KINDS)), per_node).select(
        lookup_by_kind(lambda kind: kind.start_label).alias("start_label"),
        lookup_by_kind(lambda kind: kind.type).alias("type"),
        lookup_by_kind(lambda kind: kind.end_label).alias("end_label"),
        "rel_count",
        "distinct_rels",
        "self_loops",
        lookup_by_kind(lambda kind: node_counts[kind.start_label])
        .cast("bigint")
        .alias("start_nodes"),
        lookup_by_kind(lambda kind: node_counts[kind.end_label])
        .cast("bigint")
        .alias("end_nodes"),
        "starts_used",
        "ends_used",
    )


def find_dangling_edges(graph: KnowledgeGraph) -> DataFrame:
    """Return each distinct relationship that the import drops, and which endpoint is `missing`."""
    has_start = col("has_start")
    has_end = col("has_end")
    missing = when(has_start, "end").when(has_end, "start").otherwise("both")
    dangling = union_all(
        graph.mark_known_ends(kind)
        .filter(~(has_start & has_end))
        .select(
            lit(kind.dump).alias("dump"), *ENDPOINT_COLUMNS, missing.alias("missing")
        )
        for kind in RELATIONSHIP_KINDS
    )
    return dangling.groupBy(dangling.columns).agg(F.count("*").alias("copies"))


def top_missing_pages(graph: KnowledgeGraph, count: int = 1000) -> DataFrame:
    """Return the top `count` missing pages, ranked by how many existing pages link to them."""
    targets = (
        _links_to_missing_pages(graph)
        .groupBy(col("end_uri").alias("uri"))
        .agg(
            count_distinct("start_uri").alias("linking_pages"),
            F.count("*").alias("link_count"),
        )
    )
    ranked = top_overall(targets, [desc("linking_pages"), "uri"], count)
    return ranked.select("position", "uri", "linking_pages", "link_count")


def repair_dangling_links(graph: KnowledgeGraph) -> DataFrame:
    """Match missing link targets to pages by normalized name; set `page_uri` on unique matches."""
    return _match_by_normalized_name(_links_to_missing_pages(graph), graph)


def recover_links(graph: KnowledgeGraph) -> DataFrame:
    """Return dropped links whose target matches exactly one page, as relationships to that page.

    They use the same schema and ids as the imported links, so both can be loaded together.
    """
    dropped = stage(_links_to_missing_pages(graph.prepare("page_uris", "pages")))
    unique_matches = stage(
        _match_by_normalized_name(dropped, graph).filter("matches = 1")
    )
    repaired = salted_join(
        dropped.toDF("start_uri", "target_uri"), unique_matches, "target_uri"
    )
    pairs = repaired.select("start_uri", "page_uri").toDF(*ENDPOINT_COLUMNS)
    pages = graph.pages.rows
    return encode(pairs, pages, pages, PAGE_LINK.type)


def find_heavy_hitters(links: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all targets with at least `share` of the links, and none with under half that share.

    A single scan builds fixed-size frequent-items sketches, and only the sketches are shuffled.
    Each task group then emits its top-k targets. A sketch's error is under `share / 10` of its
    links, and any target it omits has under `share / 8` of them.
    """
    k = math.ceil(8 / share)
    max_tracked = math.ceil(40 / share)
    top_targets = expr(f"approx_top_k(end_uri, {k}, {max_tracked}) AS leaders")
    groups = Staged(
        links.groupBy(task_group()).agg(top_targets, F.count("*").alias("links")),
        total=F.sum("links"),
    )
    total = groups.measured["total"] or 0
    return (
        groups.rows.select(inline("leaders").alias("target_uri", "estimate"))
        .groupBy("target_uri")
        .agg(
            F.sum("estimate").alias("estimate"),
            lit(total).cast("bigint").alias("total_links"),
        )
        .filter(col("estimate") >= 0.7 * share * total)
    )


def _links_to_missing_pages(graph: KnowledgeGraph) -> DataFrame:
    return (
        graph.mark_known_ends(PAGE_LINK)
        .filter("has_start AND NOT has_end")
        .select(*ENDPOINT_COLUMNS)
    )


def _match_by_normalized_name(links: DataFrame, graph: KnowledgeGraph) -> DataFrame:
    def normalize_name(uri_column: str) -> Column:
        return normalize_resource_name(
            col(uri_column), graph.vocabulary.resource_namespace
        ).alias("name")

    targets = links.groupBy("end_uri").count().toDF("target_uri", "link_count")
    pages_by_name = graph.page_uris.groupBy(normalize_name("uri")).agg(
        F.count("*").alias("matches"), F.min("uri").alias("page_uri")
    )
    normalized_targets = stage(targets.select("*", normalize_name("target_uri")))
    return salted_join(normalized_targets, pages_by_name, "name", "left").select(
        "target_uri",
        "link_count",
        zeroifnull("matches").alias("matches"),
        when(col("matches") == 1, col("page_uri")).alias("page_uri"),
    )
