"""Analytics for the local link structure of each page."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import totals
from tripleloom.operators.relationships import join_endpoint_attributes
from tripleloom.operators.sets import find_similar_sets
from tripleloom.operators.skew import salted_join, tiled_join
from tripleloom.sources.scratch import stage


def page_degrees(graph: KnowledgeGraph) -> DataFrame:
    """Count each page's outgoing, incoming and mutual links, and classify its `role`."""
    mutual_links = (
        graph.links.groupBy(
            least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
        )
        .count()
        .filter("count = 2")
        .select(explode(array("a", "b")).alias("id"), lit(1).alias("mutual_links"))
    )
    has_out_links = col("out_links") > 0
    has_in_links = col("in_links") > 0
    role = (
        when(has_out_links & has_in_links, "linked")
        .when(has_out_links, "orphan")
        .when(has_in_links, "dead_end")
    )
    degrees = graph.pages.annotated(
        totals("id", graph.out_links(), graph.in_links(), mutual_links)
    )
    return degrees.drop("id").fillna(0).withColumn("role", role.otherwise("isolated"))


def triangle_counts(graph: KnowledgeGraph) -> DataFrame:
    """Compute each page's neighbour count, triangle count and local clustering coefficient.

    Edges are oriented from lower to higher degree. With M undirected edges, no adjacency list is
    then longer than sqrt(2M), and the largest hub's is empty. Intersecting the lists of each edge's
    endpoints finds every triangle exactly once.
    """
    degrees = stage(graph.neighbour_counts())
    src_is_lower = col("src_neighbours") <= col("dst_neighbours")
    adjacency_lists = stage(
        join_endpoint_attributes(graph.neighbours.filter("src < dst"), degrees)
        .groupBy(when(src_is_lower, col("src")).otherwise(col("dst")).alias("low"))
        .agg(
            collect_list(when(src_is_lower, col("dst")).otherwise(col("src"))).alias(
                "above_low"
            )
        )
    )
    pairs = adjacency_lists.filter(size("above_low") > 1).withColumn(
        "mid", explode("above_low")
    )
    triangle_vertices = (
        salted_join(pairs, adjacency_lists.toDF("mid", "above_mid"), "mid")
        .select(
            "low",
            "mid",
            explode(array_intersect("above_low", "above_mid")).alias("top"),
        )
        .select(
            explode(array("low", "mid", "top")).alias("id"), lit(1).alias("triangles")
        )
    )
    neighbours = col("neighbours")
    clustering = when(
        neighbours > 1, 2 * col("triangles") / neighbours / (neighbours - 1)
    )
    counts = (
        graph.pages.annotated(totals("id", degrees, triangle_vertices))
        .drop("id")
        .fillna(0)
    )
    return counts.withColumn("clustering", clustering.otherwise(0.0))


def two_step_paths(
    graph: KnowledgeGraph, first: str, middle: str, last: str
) -> DataFrame:
    """Find two-hop paths whose pages have the classes `first`, `middle` and `last`, in that order.

    Returns (start_uri, end_uri, ways, via_uri, direct). `ways` counts the intermediate pages,
    `via_uri` is the one with the smallest id, and `direct` flags a link from start to end.
    """
    typed_links = join_endpoint_attributes(
        graph.links, stage(graph.pages_of_classes(first, middle, last))
    )

    def connects_classes(src_class: str, dst_class: str) -> Column:
        return array_contains("src_classes", src_class) & array_contains(
            "dst_classes", dst_class
        )

    link_flags = {
        "enters": connects_classes(first, middle),
        "leaves": connects_classes(middle, last),
        "direct": connects_classes(first, last),
    }
    candidate_links = stage(
        typed_links.withColumns(link_flags)
        .filter("enters OR leaves OR direct")
        .select("src", "dst", *link_flags)
    )
    first_hops = candidate_links.filter("enters").select("src", col("dst").alias("via"))
    second_hops = candidate_links.filter("leaves").select(
        col("src").alias("via"), "dst"
    )
    matches = (
        tiled_join(first_hops, second_hops, "via")
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("ways"), F.min("via").alias("via"))
        .join(
            candidate_links.filter("direct").select("src", "dst", "direct"),
            ["src", "dst"],
            "left",
        )
        .fillna(False, ["direct"])
    )
    with_uris = graph.pages.with_uris(
        stage(matches), src="start_uri", dst="end_uri", via="via_uri"
    )
    return with_uris.select("start_uri", "end_uri", "ways", "via_uri", "direct")


def similar_pages(
    graph: KnowledgeGraph, threshold: Fraction = Fraction(3, 5), min_links: int = 5
) -> DataFrame:
    """Return all page pairs with similar link targets and at least `min_links` outgoing links each."""
    eligible_pages = (
        graph.out_links().filter(col("out_links") >= min_links).select("id").toDF("src")
    )
    pairs = find_similar_sets(
        stage(salted_join(graph.links, eligible_pages, "src", "left_semi")), threshold
    )
    with_uris = graph.pages.with_uris(stage(pairs), a="uri_a", b="uri_b")
    return with_uris.select("uri_a", "uri_b", "shared", "similarity")
