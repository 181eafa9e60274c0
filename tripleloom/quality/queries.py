"""Entry points for running the data quality reports on the dumps in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.graph import load_graph
from tripleloom.operators.triples import parse_triples
from tripleloom.quality import edges, lines, page_values
from tripleloom.sources.dumps import Dumps
from tripleloom.vocabulary import PAGE_LINK


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cannot be parsed, with the rejection reason."""
    return lines.count_rejected_lines(Dumps.find(spark, data_dir).lines())


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dump's predicates and the skew of their objects."""
    return lines.profile_predicates(parse_triples(Dumps.find(spark, data_dir).lines()))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects and objects, for sizing the store."""
    return lines.estimate_distinct_terms(
        parse_triples(Dumps.find(spark, data_dir).lines())
    )


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that will become supernodes."""
    return edges.find_heavy_hitters(load_graph(spark, data_dir).candidates(PAGE_LINK))


def dropped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels rejected as titles, with the rejection reason."""
    return page_values.find_dropped_labels(load_graph(spark, data_dir))


def title_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that have no title, across all node labels."""
    return page_values.find_untitled_nodes(load_graph(spark, data_dir))


def page_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting titles and wiki URLs."""
    return page_values.find_value_conflicts(load_graph(spark, data_dir))


def wiki_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wiki URLs that are linked in only one direction."""
    return page_values.find_wiki_link_mismatches(load_graph(spark, data_dir))


def multilingual_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one readable title per page and language."""
    return page_values.multilingual_titles(load_graph(spark, data_dir))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that share a base name, along with the most linked page for each name."""
    return page_values.find_ambiguous_titles(load_graph(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the imported graph by relationship kind."""
    return edges.summarize_graph(load_graph(spark, data_dir))


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships that are dropped because an endpoint node is missing."""
    return edges.find_dangling_edges(load_graph(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most linked missing pages."""
    return edges.top_missing_pages(load_graph(spark, data_dir))


def repair_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing pages as likely matches for misspelled link targets."""
    return edges.repair_dangling_links(load_graph(spark, data_dir))


def recovered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped links that can be repaired unambiguously, as relationships ready to load."""
    return edges.recover_links(load_graph(spark, data_dir))
