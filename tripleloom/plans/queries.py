"""Run import and export jobs on the dumps in `data_dir` and summarise their output.

For jobs that read text, the lines in the input tables are first written unchanged to text files.
Output goes to `output_dir`, or to scratch space kept for the lifetime of the application.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tripleloom.graph import load_graph
from tripleloom.operators.frames import totals, union_all
from tripleloom.operators.relationships import with_degrees
from tripleloom.plans import exports, importer, landing, load_set, scores
from tripleloom.plans.importer import Importer, Stage
from tripleloom.plans.load_set import LoadSet
from tripleloom.plans.reconcile import reconcile
from tripleloom.sources import tsv
from tripleloom.sources.dumps import Dumps, write_dumps
from tripleloom.sources.scratch import scratch_path, temporary_scratch
from tripleloom.sources.single_file import merge_folder
from tripleloom.vocabulary import DUMPS, NODE_LABELS, PAGE, REDIRECTS

# File names of the published dumps, and the property names that the loader expects.
PUBLISHED_SETTINGS = {
    "files": {
        "dump_wiki": "wikipedia_links_en.nt.bz2",
        "dump_labels": "labels_en.nt.bz2",
        "dump_links": "page_links_en.nt.bz2",
        "dump_categories": "article_categories_en.nt.bz2",
        "dump_broader": "skos_categories_en.nt.bz2",
        "dump_types": "instance_types_en.nt.bz2",
    },
    "headers": {"uri": "resource", "wiki_url": "address"},
}


def import_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full import and summarise the six output folders."""
    return _run_full_import(spark, data_dir, output_dir).describe().drop("ragged_rows")


def import_page_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the page stage and return each written page with its out-degree and in-degree."""
    output, _ = _run_import_stage(spark, data_dir, output_dir, importer.PAGE_STAGE)
    pages = with_degrees(
        output.read(load_set.PAGE_NODES), output.read(load_set.PAGE_RELS)
    )
    return pages.select("uri", "id", "wiki_url", "title", "out_rels", "in_rels")


def import_category_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the category stage and return each written category with relationship counts by kind."""
    output, first_id = _run_import_stage(
        spark, data_dir, output_dir, importer.CATEGORY_STAGE
    )
    relationships = output.read(load_set.CATEGORY_RELS)
    ends_at_page = col("end_id") < first_id
    counts = totals(
        "id",
        relationships.select(
            col("start_id").alias("id"),
            ends_at_page.cast("int").alias("to_pages"),
            (~ends_at_page).cast("int").alias("to_categories"),
        ),
        relationships.filter(~ends_at_page).select(
            col("end_id").alias("id"), lit(1).alias("from_categories")
        ),
    )
    categories = (
        output.read(load_set.CATEGORY_NODES).join(counts, "id", "left").fillna(0)
    )
    return categories.select(
        "uri", "id", "title", "to_pages", "to_categories", "from_categories"
    )


def import_ontology_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ontology stage and return each written class with its relationship and page counts."""
    output, _ = _run_import_stage(spark, data_dir, output_dir, importer.ONTOLOGY_STAGE)
    counts = (
        output.read(load_set.ONTOLOGY_RELS)
        .groupBy(col("start_id").alias("id"))
        .agg(
            count("*").alias("rel_count"), count_distinct("end_id").alias("page_count")
        )
    )
    classes = output.read(load_set.ONTOLOGY_NODES).join(counts, "id", "left").fillna(0)
    return classes.select("uri", "id", "title", "rel_count", "page_count")


def ingest_compressed_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest bzip2-compressed dumps into a triple table and return line counts per dump."""
    output_path = output_dir or scratch_path(spark, "triples")
    with _text_dumps(spark, data_dir, compression="bzip2") as compressed_dumps:
        return landing.ingest(compressed_dumps, output_path)


def export_merged_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the import, merge each folder into a single file, and summarise the six files."""
    output_path = output_dir or scratch_path(spark, "graph")
    LoadSet(spark, output_path).require_mergeable()
    summary = tsv.describe(
        spark, _run_full_import(spark, data_dir, output_path).merge_files()
    )
    return summary.withColumnRenamed("name", "file_name").drop("min_id", "max_id")


def deliver_published_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert dumps with their published file names to six bulk load files and return the nodes."""
    output_path = output_dir or scratch_path(spark, "delivery")
    dumps = Dumps.find(spark, data_dir)
    with temporary_scratch(spark):
        release_dir = (
            scratch_path(spark, "release") if dumps.format == "parquet" else data_dir
        )
        if release_dir != data_dir:
            lines_by_dump = {dump: dumps.lines(dump) for dump in DUMPS}
            write_dumps(
                lines_by_dump,
                release_dir,
                "bzip2",
                dumps.vocabulary,
                PUBLISHED_SETTINGS,
            )
        importer.deliver_release(
            spark, release_dir, f"{output_path}/loader", f"{output_path}/graph"
        )

    paths = {
        output: f"{output_path}/loader/{output.merged_file}"
        for output in load_set.OUTPUTS
    }
    nodes = union_all(
        output.layout.read(spark, path).withColumn(
            "header", lit(tsv.read_header(spark, path))
        )
        for output, path in paths.items()
        if output in load_set.NODE_OUTPUTS
    )
    rels = load_set.RELATIONSHIP_LAYOUT.read(
        spark, *map(paths.get, load_set.RELATIONSHIP_OUTPUTS)
    )
    title = nullif("title", lit("")).alias("title")
    return with_degrees(nodes, rels).select(
        "label", "uri", "id", "header", title, "wiki_url", "out_rels", "in_rels"
    )


def import_folding_redirects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import with `fold_redirects` enabled and return alias and relationship counts per page."""
    output = _get_load_set(spark, output_dir)
    with _text_dumps(spark, data_dir, (*DUMPS, REDIRECTS)) as dumps:
        job = Importer(dumps, output, fold_redirects=True)
        job.run()
    counts = totals(
        "id",
        job.aliases().selectExpr("id", "1 AS aliases"),
        output.read(load_set.PAGE_RELS).selectExpr(
            "stack(2, start_id, 1, 0, end_id, 0, 1) AS (id, out_rels, in_rels)"
        ),
        output.read(load_set.CATEGORY_RELS).selectExpr(
            "end_id AS id", "1 AS from_categories"
        ),
        output.read(load_set.ONTOLOGY_RELS).selectExpr(
            "end_id AS id", "1 AS from_classes"
        ),
    )
    pages = output.read(load_set.PAGE_NODES).join(counts, "id", "left").fillna(0)
    return pages.select("uri", "id", "title", *counts.columns[1:])


def import_scored_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the dumps once, import with graph scores as page properties, and return the pages."""
    output_path = output_dir or scratch_path(spark, "scored")
    ingest_compressed_dumps(spark, data_dir, f"{output_path}/ingested")
    output = scores.import_with_scores(
        spark, f"{output_path}/ingested", f"{output_path}/graph"
    )
    return output.read(load_set.PAGE_NODES).drop("label", "wiki_url")


def roundtrip_page_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the page nodes, merge them into a single file, and read them back as a loader would."""
    output = _get_load_set(spark, output_dir)
    page_spec = load_set.PAGE_NODES
    output.write(page_spec, load_graph(spark, data_dir).nodes(PAGE))
    merged_path = f"{output.path}/{page_spec.merged_file}"
    merge_folder(spark, output.folder(page_spec), merged_path)
    return page_spec.layout.read(spark, merged_path)


def reconcile_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the import, reconcile its output against the dumps, and count lines by outcome."""
    return reconcile(
        Dumps.find(spark, data_dir), _run_full_import(spark, data_dir, output_dir)
    )


def weighted_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate duplicate links and write them as weighted relationships."""
    output_path = output_dir or scratch_path(spark, "weighted-links")
    return exports.export_weighted_links(load_graph(spark, data_dir), output_path)


def page_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per page, for a search index."""
    output_path = output_dir or scratch_path(spark, "documents")
    return exports.export_page_documents(load_graph(spark, data_dir), output_path)


def export_category_subgraph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str = "Lives",
) -> DataFrame:
    """Export the subgraph rooted at `category` and return each written node with its degrees."""
    graph = load_graph(spark, data_dir)
    output = _get_load_set(spark, output_dir)
    exports.export_subgraph(graph, graph.vocabulary.category_prefix + category, output)
    nodes = with_degrees(output.nodes(), output.relationships())
    return nodes.select("label", "uri", "id", "out_rels", "in_rels")


def _get_load_set(spark: SparkSession, output_dir: str | None) -> LoadSet:
    return LoadSet(spark, output_dir or scratch_path(spark, "graph"))


@contextmanager
def _text_dumps(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = DUMPS,
    compression: str = "gzip",
) -> Iterator[Dumps]:
    with temporary_scratch(spark):
        yield Dumps.find(spark, data_dir).as_text(
            scratch_path(spark, "dumps"), names, compression
        )


def _run_full_import(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LoadSet:
    output_path = output_dir or scratch_path(spark, "graph")
    with _text_dumps(spark, data_dir) as dumps:
        output = LoadSet(spark, output_path, dumps.headings)
        Importer(dumps, output).run()
    return output


def _run_import_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None, stage: Stage
) -> tuple[LoadSet, int]:
    """Run one stage with IDs offset by the upstream node count. Return its output and first ID."""
    output = _get_load_set(spark, output_dir)
    graph = load_graph(spark, data_dir)
    with _text_dumps(spark, data_dir, stage.dumps) as dumps:
        upstream_counts = graph.node_counts(
            *NODE_LABELS[: NODE_LABELS.index(stage.label)]
        )
        first_id = sum(upstream_counts.values())
        Importer(dumps, output).run(
            [stage], graph.pages.rows if upstream_counts else None, first_id
        )
    return output, first_id
