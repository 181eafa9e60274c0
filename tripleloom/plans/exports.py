"""Export the graph for downstream stores as weighted links, JSON documents or subgraph load sets."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripleloom.algorithms.traversal import breadth_first_search
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import union_all
from tripleloom.operators.skew import salted_join
from tripleloom.plans.importer import STAGES, Stage
from tripleloom.plans.load_set import OUTPUTS, RELATIONSHIP_LAYOUT, LoadSet
from tripleloom.session import run_concurrently
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage
from tripleloom.sources.tsv import Field, TsvLayout
from tripleloom.vocabulary import (
    CATEGORY,
    HAS_LINK,
    CATEGORY_MEMBERSHIP,
    ONTOLOGY,
    PAGE,
    PAGE_LINK,
    TYPE_ASSIGNMENT,
)

WEIGHTED_LAYOUT = TsvLayout(*RELATIONSHIP_LAYOUT.fields, Field("weight", "bigint"))


def export_weighted_links(graph: KnowledgeGraph, output_dir: str) -> DataFrame:
    """Write deduplicated links, weighted by their occurrence count.

    Returns the links with their URIs and `back_weight`, the weight of the reverse link.
    """
    start, end = col("start_id"), col("end_id")
    is_ascending = start <= end

    def get_endpoint_column(is_lower: bool, field: str) -> Column:
        return when(is_ascending == is_lower, col(f"start_{field}")).otherwise(
            col(f"end_{field}")
        )

    def build_link(source: str, target: str) -> Column:
        return struct(
            col(f"{source}_uri").alias("start_uri"),
            col(f"{target}_uri").alias("end_uri"),
            col(f"{source}_id").alias("start_id"),
            col(f"{target}_id").alias("end_id"),
            col(f"from_{source}").alias("weight"),
            col(f"from_{target}").alias("back_weight"),
        )

    # Aggregate both directions of a pair in one group to avoid a self-join.
    pair_counts = (
        graph.relationships(PAGE_LINK)
        .groupBy(
            *(
                get_endpoint_column(True, field).alias(f"low_{field}")
                for field in ("id", "uri")
            ),
            *(
                get_endpoint_column(False, field).alias(f"high_{field}")
                for field in ("id", "uri")
            ),
        )
        .agg(
            count_if(is_ascending).alias("from_low"),
            count_if(start >= end).alias("from_high"),
        )
    )
    forward = build_link("low", "high")
    reverse = build_link("high", "low")
    directions = when(col("low_id") == col("high_id"), array(forward))
    links = pair_counts.select(inline(directions.otherwise(array(forward, reverse))))
    links = stage(links.filter(col("weight") > 0))
    WEIGHTED_LAYOUT.write(links.withColumn("type", lit(HAS_LINK)), output_dir)
    return links


def page_documents(graph: KnowledgeGraph) -> DataFrame:
    """Return one row per page with its categories, classes, outgoing links and incoming link count."""
    targets = graph.pages.with_uris(graph.links, dst="target")
    outgoing_links = targets.groupBy(col("src").alias("id")).agg(
        sort_array(collect_list("target")).alias("links_to")
    )
    assignments = union_all(
        graph.candidates(kind).toDF(name, "uri")
        for kind, name in (
            (CATEGORY_MEMBERSHIP, "category"),
            (TYPE_ASSIGNMENT, "class"),
        )
    )
    assignments_by_page = assignments.groupBy("uri").agg(
        sort_array(collect_set("category")).alias("categories"),
        sort_array(collect_set("class")).alias("classes"),
    )
    array_columns = (
        coalesce(name, array()).alias(name)
        for name in ("categories", "classes", "links_to")
    )
    return (
        graph.pages.rows.join(assignments_by_page, "uri", "left")
        .join(outgoing_links, "id", "left")
        .join(graph.in_links(), "id", "left")
        .select(
            "uri",
            "title",
            "wiki_url",
            *array_columns,
            zeroifnull("in_links").alias("in_links"),
        )
    )


def export_page_documents(graph: KnowledgeGraph, output_dir: str) -> DataFrame:
    """Write `page_documents` as JSON Lines and return a DataFrame over the written files."""
    documents = page_documents(graph)
    documents.write.json(output_dir, ignoreNullFields=False)
    return graph.spark.read.json(output_dir, documents.schema, mode="FAILFAST")


def export_subgraph(graph: KnowledgeGraph, category_uri: str, output: LoadSet) -> None:
    """Write the subgraph rooted at a category as a load set, preserving the full graph's IDs.

    Includes the category's descendant categories and pages, the classes of those pages, and all
    relationships between these nodes.
    """
    Files(graph.spark).require_absent(map(output.folder, OUTPUTS))
    graph.prepare("hierarchy", "memberships", "typings")
    root = graph.categories.rows.filter(col("uri") == category_uri).select("id")
    categories = breadth_first_search(graph.hierarchy, root).select(
        col("id").alias("category")
    )
    memberships = salted_join(graph.memberships, categories, "category", "left_semi")
    pages = stage(memberships.select("page").distinct())
    classes = (
        salted_join(graph.typings, pages, "page", "left_semi")
        .select("class")
        .distinct()
    )
    ids_by_label = {PAGE: pages, CATEGORY: categories, ONTOLOGY: classes}

    def select_nodes(label: str) -> tuple[str, DataFrame]:
        ids = ids_by_label[label].select(
            (ids_by_label[label][0] + graph.first_id(label)).alias("id")
        )
        return label, stage(graph.nodes(label).join(ids, "id", "left_semi"))

    nodes = dict(
        run_concurrently(
            graph.spark, *(partial(select_nodes, label) for label in ids_by_label)
        )
    )

    def write_relationships(import_stage: Stage) -> None:
        relationships = union_all(
            graph.relationships(kind, nodes) for kind in import_stage.kinds
        )
        output.write(import_stage.relationships, relationships)

    run_concurrently(
        graph.spark,
        *(
            partial(output.write, import_stage.nodes, nodes[import_stage.label])
            for import_stage in STAGES
        ),
        *(partial(write_relationships, import_stage) for import_stage in STAGES),
    )
