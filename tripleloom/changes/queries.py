"""Incremental update jobs over the dumps, change feed and node registry in `data_dir`.

Output goes to `output_dir`, or by default to scratch space kept for the application's lifetime.
"""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.changes import feed, history, next_release, registry
from tripleloom.changes.page_table import PageTable
from tripleloom.changes.triple_store import TripleStore
from tripleloom.graph import load_graph
from tripleloom.operators.relationships import with_degrees
from tripleloom.operators.triples import parse_triples
from tripleloom.plans.importer import run_import
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import Dumps, read_vocabulary
from tripleloom.sources.scratch import scratch_path
from tripleloom.vocabulary import PAGE

REGISTRY_TABLE = "node_registry.parquet"


def validate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid changes, quarantine invalid ones, and return each change's status."""
    path = output_dir or scratch_path(spark, "changes")
    return feed.validate_feed(feed.read_feed(spark, data_dir), path)


def merge_triple_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Store the release, merge the feed in order of publication, and return the next release."""
    store = TripleStore(spark, output_dir or scratch_path(spark, "triple-store"))
    deliveries = feed.read_feed(spark, data_dir)

    def merge_feed() -> None:
        batch_number = feed.assign_batch_number(deliveries, num_batches)
        for batch in range(num_batches):
            store.merge(
                feed.filter_valid_deliveries(deliveries.filter(batch_number == batch))
            )

    run_concurrently(
        spark,
        lambda: store.load_release(_read_release_triples(spark, data_dir)),
        merge_feed,
    )
    return store.triples()


def upsert_page_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the release's pages, apply the feed, and return the action taken for each page."""
    release = load_graph(spark, data_dir)
    table = PageTable(spark, output_dir or scratch_path(spark, "pages"))
    table.load(release.nodes(PAGE))
    changes = feed.filter_valid_deliveries(feed.read_feed(spark, data_dir))
    return next_release.update_pages(table, release, changes)


def relationship_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the relationships to create and delete for the next release."""
    changes = feed.filter_valid_deliveries(feed.read_feed(spark, data_dir))
    vocabulary = read_vocabulary(spark, data_dir)
    delta = next_release.relationship_delta(
        _read_release_triples(spark, data_dir), changes, vocabulary
    )
    return next_release.write_delta(delta, output_dir or scratch_path(spark, "delta"))


def upsert_node_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign registered or new ids to the release's nodes, and retire nodes no longer present."""
    path = output_dir or scratch_path(spark, "registry")
    registered = registry.read_registry(spark, f"{data_dir}/{REGISTRY_TABLE}")
    return registry.update_registry(
        registered, load_graph(spark, data_dir).named_nodes(), path
    )


def import_with_stable_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the graph reusing ids from earlier loads, and return each node with its degrees."""
    path = output_dir or scratch_path(spark, "graph")
    load_set = run_import(
        spark, data_dir, path, registry=f"{data_dir}/{REGISTRY_TABLE}"
    )
    nodes = with_degrees(load_set.nodes(), load_set.relationships())
    return nodes.select("label", "uri", "id", "out_rels", "in_rels")


def triple_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity periods of all triples as a table, and return it."""
    changes = feed.valid_changes(feed.read_feed(spark, data_dir))
    periods = history.build_validity_periods(
        _read_release_triples(spark, data_dir), changes
    )
    path = output_dir or scratch_path(spark, "history")
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def _read_release_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_triples(Dumps.find(spark, data_dir).lines())
