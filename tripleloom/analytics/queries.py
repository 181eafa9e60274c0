"""Analytics queries over the dumps in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.analytics import categories, classes, cocitation, hierarchy, links
from tripleloom.graph import load_graph


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's degrees and flag orphan, dead-end and isolated pages."""
    return links.page_degrees(load_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per page to measure local clustering."""
    return links.triangle_counts(load_graph(spark, data_dir))


def typed_path_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop paths matching Person -> Organisation -> Place."""
    graph = load_graph(spark, data_dir)
    pattern = map(graph.vocabulary.class_uri, ("Person", "Organisation", "Place"))
    return links.two_step_paths(graph, *pattern).toDF(
        "person_uri", "place_uri", "organisations", "first_organisation", "direct"
    )


def approx_similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with nearly identical outgoing links (e.g. duplicates), with no false negatives."""
    return links.similar_pages(load_graph(spark, data_dir))


def co_cited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages most often co-cited with each page."""
    return cocitation.co_cited_pages(load_graph(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's size, position in the hierarchy and cohesion."""
    return categories.category_stats(load_graph(spark, data_dir))


def top_pages_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most linked pages in each category."""
    return categories.top_pages_per_category(load_graph(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that share most of their pages and are candidates for merging."""
    return categories.category_overlap(load_graph(spark, data_dir))


def category_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page links into a weighted graph of categories."""
    return categories.category_link_graph(load_graph(spark, data_dir))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the category hierarchy."""
    return hierarchy.category_ancestors(load_graph(spark, data_dir))


def category_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's depth, one of its parents and its breadcrumb path."""
    return hierarchy.category_depths(load_graph(spark, data_dir))


def category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are part of a cycle in the hierarchy."""
    return hierarchy.category_cycles(load_graph(spark, data_dir))


def cycle_closing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edges to drop to make the hierarchy acyclic while preserving category depths."""
    return hierarchy.cycle_closing_edges(load_graph(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pages in each category and all of its descendants."""
    return hierarchy.category_rollup(load_graph(spark, data_dir))


def page_main_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's nearest top-level topic, for browsing the graph by subject."""
    return hierarchy.page_main_topics(load_graph(spark, data_dir))


def redundant_category_rels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitively redundant category memberships and hierarchy edges."""
    return hierarchy.redundant_category_rels(load_graph(spark, data_dir))


def class_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page links by source class and target class."""
    return classes.class_link_matrix(load_graph(spark, data_dir))


def class_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer subclass and equivalence relations from the pages that classes share."""
    return classes.class_hierarchy(load_graph(spark, data_dir))


def implied_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type statements missing from each page's class chain."""
    return classes.implied_types(load_graph(spark, data_dir))


def most_specific_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's most specific class, for use as a node label."""
    return classes.most_specific_class(load_graph(spark, data_dir))


def category_class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that imply a class."""
    return classes.category_class_rules(load_graph(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of page in-degree for each class."""
    return classes.degree_quantiles(load_graph(spark, data_dir))
