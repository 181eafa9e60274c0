"""Quality reports on dropped, conflicting or ambiguous titles and wiki URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    lit,
    lower,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripleloom.functions.ntriples import IRI
from tripleloom.functions.text import (
    base_name,
    has_invalid_percent_escape,
    resolve_escapes,
)
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import union_all
from tripleloom.operators.nodes import NAME_FROM_URI
from tripleloom.operators.pages import in_title_language
from tripleloom.operators.rules import DumpRule, get_dump_rule
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import LABELS, PAGE, WIKI


def _with_is_page(df: DataFrame, graph: KnowledgeGraph) -> DataFrame:
    pages = graph.page_uris.withColumn("is_page", lit(True))
    return salted_join(df, pages, "uri", "left").fillna(False, ["is_page"])


def find_dropped_labels(graph: KnowledgeGraph) -> DataFrame:
    """Return labels rejected as titles, the reason, and whether the resource is still a page."""
    rule = get_dump_rule(LABELS, graph.vocabulary)
    text = col("object")
    reason = (
        when(~rule.has_object_kind(), "not_literal")
        .when(rule.is_excluded(), "file")
        .when(~in_title_language(graph.vocabulary), "language")
        .when(has_invalid_percent_escape(text), "undecodable")
        .when(text == "", "empty")
    )
    dropped = (
        graph.triples(LABELS)
        .filter(rule.has_predicate() & reason.isNotNull())
        .select("subject", text, "lang", reason)
        .toDF("uri", "raw_text", "lang", "reason")
    )
    return _with_is_page(dropped, graph)


def find_untitled_nodes(graph: KnowledgeGraph) -> DataFrame:
    """Return (label, uri, reason) for untitled nodes. The reason is 'undecodable' or 'absent'."""
    vocabulary, uri = graph.vocabulary, col("uri")
    undecodable = (
        graph.triples(LABELS)
        .filter(
            get_dump_rule(LABELS, vocabulary).accepts() & in_title_language(vocabulary)
        )
        .filter(has_invalid_percent_escape(col("object")))
        .selectExpr("subject AS uri", "true AS undecodable")
    )
    pages = (
        graph.page_values()
        .filter("title IS NULL")
        .join(undecodable.distinct(), "uri", "left")
    )
    untitled = [pages.select(lit(PAGE).alias("label"), uri, "undecodable")]
    for label, extract_name in NAME_FROM_URI.items():
        name = extract_name(uri)
        untitled.append(
            graph.uris(label)
            .filter(has_invalid_percent_escape(name) | (name == ""))
            .select(
                lit(label).alias("label"),
                uri,
                has_invalid_percent_escape(name).alias("undecodable"),
            )
        )
    reason = when(col("undecodable"), "undecodable").otherwise("absent")
    return union_all(untitled).select("label", "uri", reason.alias("reason"))


def find_value_conflicts(graph: KnowledgeGraph) -> DataFrame:
    """List conflicting values for pages with multiple titles or URLs, and for shared URLs."""
    titles = graph.page_names().selectExpr(
        "'title' AS kind", "uri AS item", "title AS choice"
    )
    urls = graph.wiki_links().selectExpr(
        "stack(2, 'wiki_url', uri, wiki_url, 'shared_url', wiki_url, uri) AS (kind, item, choice)"
    )
    candidates = stage(titles.unionByName(urls).distinct())
    # Nearly every item has a single value, so count first and collect lists only for conflicts.
    choice_counts = candidates.groupBy("kind", "item").agg(
        count("*").alias("choice_count")
    )
    return (
        salted_join(
            candidates,
            stage(choice_counts.filter("choice_count > 1")),
            ["kind", "item"],
        )
        .groupBy("kind", "item", "choice_count")
        .agg(sort_array(collect_list("choice")).alias("choices"))
        .select("kind", "item", "choices", "choice_count")
    )


def find_wiki_link_mismatches(graph: KnowledgeGraph) -> DataFrame:
    """Return the (uri, wiki_url) pairs that appear in the dump in only one direction."""
    vocabulary = graph.vocabulary
    rule = DumpRule(
        (vocabulary.primary_topic, vocabulary.primary_topic_of),
        IRI,
        (vocabulary.file_prefix,),
    )
    is_forward = col("predicate") == vocabulary.primary_topic
    one_way_links = (
        graph.triples(WIKI)
        .filter(rule.accepts())
        .groupBy(
            when(is_forward, col("object")).otherwise(col("subject")).alias("uri"),
            when(is_forward, col("subject")).otherwise(col("object")).alias("wiki_url"),
        )
        .agg(
            bool_or(is_forward).alias("forward"), bool_or(~is_forward).alias("inverse")
        )
        .filter(col("forward") != col("inverse"))
    )
    direction = when(col("forward"), "forward").otherwise("inverse").alias("stated")
    return _with_is_page(one_way_links.select("uri", "wiki_url", direction), graph)


def multilingual_titles(graph: KnowledgeGraph) -> DataFrame:
    """Return the first unescaped label in sort order and a variant count per page and language."""
    has_tagged_text = col("lang").isNotNull() & (col("object") != "")
    return (
        graph.triples(LABELS)
        .filter(
            get_dump_rule(LABELS, graph.vocabulary).has_predicate() & has_tagged_text
        )
        .select(
            col("subject").alias("uri"),
            lower("lang").alias("lang"),
            resolve_escapes(col("object")).alias("title"),
        )
        .distinct()
        .groupBy("uri", "lang")
        .agg(F.min("title").alias("title"), count("*").alias("variants"))
        .transform(salted_join, graph.page_uris, "uri", "left_semi")
    )


def find_ambiguous_titles(graph: KnowledgeGraph) -> DataFrame:
    """Return pages that share a base name, along with the most linked page for each name."""
    titled_pages = stage(
        graph.pages.rows.filter(col("title").isNotNull())
        .join(graph.in_links(), "id", "left")
        .select(
            "uri",
            base_name(col("title")).alias("name"),
            zeroifnull("in_links").alias("in_links"),
        )
    )
    shared_names = (
        titled_pages.groupBy("name")
        .agg(
            count("*").alias("meanings"),
            F.min(struct(-col("in_links"), "uri"))["uri"].alias("main_uri"),
        )
        .filter(col("meanings") > 1)
    )
    return salted_join(titled_pages, shared_names, "name").select(
        "uri", "name", "meanings", "in_links", "main_uri"
    )
