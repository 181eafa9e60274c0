"""Category analytics based on page membership."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import totals
from tripleloom.operators.ordering import top_per_group
from tripleloom.operators.sets import find_similar_sets
from tripleloom.operators.skew import salted_join, tiled_join
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import Staged, stage

_LINK_COUNTS = ("link_count", "source_pages", "target_pages")


def category_stats(graph: KnowledgeGraph) -> DataFrame:
    """Count each category's pages, children, parents, and internal and external page links."""
    graph.prepare("links", "memberships", "hierarchy")
    edges = graph.hierarchy.filter("src <> dst")
    one = lit(1)
    out_links = graph.out_links().toDF("page", "links")
    members = salted_join(graph.memberships, out_links, "page", "left")
    counts = totals(
        "id",
        members.select(col("category").alias("id"), one.alias("pages"), "links"),
        edges.select(col("src").alias("id"), one.alias("children")),
        edges.select(col("dst").alias("id"), one.alias("parents")),
        graph.inner_links.select(col("category").alias("id"), one.alias("inner_links")),
    )
    return (
        graph.categories.annotated(counts)
        .fillna(0)
        .withColumn("outer_links", col("links") - col("inner_links"))
        .withColumn("cohesion", try_divide("inner_links", "links"))
        .drop("id", "links")
    )


def top_pages_per_category(graph: KnowledgeGraph, count: int = 3) -> DataFrame:
    """Return the top `count` pages per category, ranked by in-degree across the whole graph."""
    graph.prepare("links", "memberships")
    in_links = graph.in_links().toDF("page", "in_links")
    members = salted_join(graph.memberships, in_links, "page", "left").fillna(0)
    top_pages = stage(
        top_per_group(members, ["category"], [desc("in_links"), "page"], count)
    )
    pages = graph.pages.rows.selectExpr("id AS page", "uri AS page_uri", "title")
    with_uris = salted_join(
        graph.categories.with_uris(top_pages, category="category_uri"), pages, "page"
    )
    return with_uris.select("category_uri", "position", "page_uri", "title", "in_links")


def category_overlap(
    graph: KnowledgeGraph, threshold: Fraction = Fraction(1, 2), min_shared: int = 2
) -> DataFrame:
    """Return all category pairs whose page sets meet the similarity `threshold`."""
    pairs = stage(find_similar_sets(graph.memberships, threshold, min_shared))
    return (
        graph.categories.with_uris(pairs, a="uri_a", b="uri_b")
        .withColumnsRenamed({"size_a": "pages_a", "size_b": "pages_b"})
        .select("uri_a", "uri_b", "pages_a", "pages_b", "shared", "similarity")
    )


def category_link_graph(graph: KnowledgeGraph, min_links: int = 3) -> DataFrame:
    """Count the links and distinct source and target pages for each pair of different categories."""
    links = graph.prepare("links", "widely_filed").links
    source_counts, target_counts = run_concurrently(
        graph.spark,
        partial(_compute_partial_link_counts, graph, links.select("src", "dst")),
        partial(_compute_partial_link_counts, graph, links.select("dst", "src")),
    )
    pairs = (
        source_counts.toDF("from_id", "to_id", "link_count", "source_pages")
        .unionByName(
            target_counts.drop("links").toDF("to_id", "from_id", "target_pages"),
            allowMissingColumns=True,
        )
        .filter("from_id <> to_id")
        .groupBy("from_id", "to_id")
        .agg(*(F.sum(name).alias(name) for name in _LINK_COUNTS))
        .filter(col("link_count") >= min_links)
    )
    with_uris = graph.categories.with_uris(
        stage(pairs), from_id="from_category", to_id="to_category"
    )
    return with_uris.select("from_category", "to_category", *_LINK_COUNTS)


def _compute_partial_link_counts(graph: KnowledgeGraph, links: DataFrame) -> DataFrame:
    """Return partial counts (near, far, links, pages), to be summed per category pair.

    The counts cover links from category `near` to category `far` and their distinct pages in `near`.

    Neighbours are mapped to their categories and aggregated first, so a page counts once per `far`
    category. Links to a page's `widest` neighbour, the one with the most categories, are
    pre-aggregated by `near` before they are expanded.
    """
    links = links.toDF("page", "neighbour")
    near_members = graph.memberships.toDF("near", "page")
    far_members = graph.memberships.toDF("far", "neighbour")
    top_neighbours = Staged(
        salted_join(
            links, graph.widely_filed.toDF("neighbour", "categories"), "neighbour"
        )
        .groupBy("page")
        .agg(expr("max(struct(categories, neighbour)).neighbour AS widest")),
        pages=F.count("*"),
    )
    if not top_neighbours.measured["pages"]:
        link_counts = stage(
            tiled_join(links, far_members, "neighbour").groupBy("page", "far").count()
        )
        expanded = tiled_join(link_counts, near_members, "page")
        return expanded.selectExpr("near", "far", "count AS links", "1 AS pages")

    other_links = salted_join(links, top_neighbours.rows, "page", "left").filter(
        "NOT neighbour <=> widest"
    )
    link_counts = (
        tiled_join(other_links, far_members, "neighbour")
        .groupBy("page", "widest", "far")
        .count()
    )
    already_counted = far_members.selectExpr("far", "neighbour AS widest", "0 AS pages")
    link_counts = salted_join(
        stage(link_counts), already_counted, ["widest", "far"], "left"
    ).fillna({"pages": 1})
    preaggregated = stage(
        salted_join(near_members, top_neighbours.rows, "page")
        .groupBy("near", "widest")
        .count()
    )
    top_neighbour_counts = tiled_join(
        preaggregated, far_members.toDF("far", "widest"), "widest"
    )
    return (
        tiled_join(stage(link_counts), near_members, "page")
        .selectExpr("near", "far", "count AS links", "pages")
        .union(top_neighbour_counts.select("near", "far", "count", "count"))
    )
