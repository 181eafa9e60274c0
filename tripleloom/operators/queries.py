"""Queries for each step from raw lines to the property graph, run on the dumps in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripleloom.graph import load_graph
from tripleloom.operators import relationships, triples
from tripleloom.operators.frames import union_all
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import (
    CATEGORY,
    DUMPS,
    CATEGORY_MEMBERSHIP,
    ONTOLOGY,
    PAGE,
    PAGE_LINK,
    SUBCATEGORY,
    TYPE_ASSIGNMENT,
)


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each dump."""
    dumps = Dumps.find(spark, data_dir)
    return union_all(
        dumps.lines(dump).agg(lit(dump).alias("dump"), count("*").alias("line_count"))
        for dump in DUMPS
    )


def parse_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every triple line in the six dumps into its terms."""
    return triples.parse_triples(Dumps.find(spark, data_dir).lines())


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wiki URLs of resources, excluding files."""
    return load_graph(spark, data_dir).wiki_links()


def page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded English titles of resources, excluding files."""
    return load_graph(spark, data_dir).page_names()


def pages_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's wiki URL and title, before IDs are assigned."""
    return load_graph(spark, data_dir).page_values()


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate page links as URI pairs, excluding files and categories."""
    return load_graph(spark, data_dir).candidates(PAGE_LINK)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate category memberships as (category, member) URI pairs."""
    return load_graph(spark, data_dir).candidates(CATEGORY_MEMBERSHIP)


def broader_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate category hierarchy edges as (broader, narrower) URI pairs."""
    return load_graph(spark, data_dir).candidates(SUBCATEGORY)


def type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate type assignments as (class, instance) URI pairs."""
    return load_graph(spark, data_dir).candidates(TYPE_ASSIGNMENT)


def page_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one node per resource with a wiki URL or a title."""
    return (
        load_graph(spark, data_dir)
        .nodes(PAGE)
        .select("uri", "id", "label", "wiki_url", "title")
    )


def category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one titled node per referenced category, with IDs following the page IDs."""
    return load_graph(spark, data_dir).nodes(CATEGORY)


def ontology_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one titled node per referenced class, with IDs following the page and category IDs."""
    return load_graph(spark, data_dir).nodes(ONTOLOGY)


def node_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from label and URI to node ID."""
    return load_graph(spark, data_dir).node_index()


def id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID range and node count for each label."""
    return (
        node_index(spark, data_dir)
        .groupBy("label")
        .agg(
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count("*").alias("nodes"),
        )
    )


def page_rels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links between pages as node ID pairs."""
    return load_graph(spark, data_dir).relationships(PAGE_LINK)


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final target of each redirect, flagging broken chains and loops."""
    return load_graph(spark, data_dir).redirect_targets


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite links to their final redirect targets, so that fewer are dropped."""
    return load_graph(spark, data_dir).redirected_links()


def category_rels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category-to-page and category-to-subcategory relationships as node ID pairs."""
    graph = load_graph(spark, data_dir)
    return union_all(
        graph.relationships(kind).withColumn("end_label", lit(kind.end_label))
        for kind in (CATEGORY_MEMBERSHIP, SUBCATEGORY)
    )


def ontology_rels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class-to-page relationships as node ID pairs."""
    return load_graph(spark, data_dir).relationships(TYPE_ASSIGNMENT)


def grouped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted members of each category and class, in blocks of up to 1,000."""
    graph = load_graph(spark, data_dir)
    memberships = union_all(
        graph.candidates(kind)
        .toDF("uri", "member")
        .withColumn("label", lit(kind.start_label))
        for kind in (CATEGORY_MEMBERSHIP, TYPE_ASSIGNMENT)
    )
    # Range partitioning scans its input twice, so stage it to avoid parsing the lines again.
    return relationships.group_members(stage(memberships))


def explode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the blocks from `grouped_members` back into one row per member."""
    return relationships.ungroup_members(grouped_members(spark, data_dir))
