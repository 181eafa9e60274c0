"""Test that incremental updates match a full recomputation from the next release."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_sql_definition, create_df
from tests.releases import START_TIME
from tripleloom import Dumps, load_graph
from tripleloom.changes import feed, history, queries, registry
from tripleloom.changes.page_table import PageTable
from tripleloom.changes.triple_store import apply_changes, write_release
from tripleloom.operators.triples import parse_triples


@pytest.fixture
def release(spark, awkward_dir):
    return parse_triples(Dumps.find(spark, awkward_dir).lines())


@pytest.fixture
def changes(spark, awkward_dir):
    return feed.valid_changes(feed.read_feed(spark, awkward_dir))


def test_validation_splits_changes_into_valid_and_quarantined(
    spark, awkward_dir, tmp_path
):
    statuses = queries.validate_changes(spark, awkward_dir, str(tmp_path))
    expected = run_sql_definition("valid_changes", awkward_dir)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changes").select(expected.column_names),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("change_id", "status"),
        statuses.filter("status <> 'valid'").select("change_id", "status"),
    )


def test_write_release_round_trips_triples(release, tmp_path):
    assert_same_rows(
        parse_triples(write_release(release, str(tmp_path)).lines()), release
    )


def test_history_reconstructs_point_in_time_snapshot(release, changes):
    as_of = START_TIME + timedelta(hours=20)
    assert_same_rows(
        history.triples_as_of(history.build_validity_periods(release, changes), as_of),
        apply_changes(
            release.distinct(), changes.filter(col("changed_at") <= as_of)
        ).drop("change_id"),
    )


def test_deleted_page_id_is_reserved_for_the_same_page(spark, tmp_path):
    table = PageTable(spark, str(tmp_path))
    schema = "uri STRING, wiki_url STRING, title STRING"
    for batch in (
        [("b", None, "B")],
        [("b", None, None)],
        [("a", None, "A"), ("b", "w", None)],
    ):
        table.set_values(create_df(spark, batch, schema))
    assert_same_rows(table.pages(), [("b", 0, "w", None), ("a", 1, None, "A")])


def test_updating_one_page_reads_only_its_bucket(spark, tmp_path):
    table = PageTable(spark, str(tmp_path))
    table.load(
        spark.range(200).selectExpr(
            "string(id) uri", "id", "'w' wiki_url", "'old' title"
        )
    )
    update_df = create_df(
        spark, [("7", "w", "new")], "uri STRING, wiki_url STRING, title STRING"
    )
    bucket_dir = f"partition={update_df.select(table.table.partition_by).first()[0]}"
    other_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != bucket_dir
    ]
    assert other_files
    for file in other_files:
        # Corrupt the other buckets so that reading any of them fails.
        file.write_bytes(b"spoilt")
    assert_same_rows(
        table.set_values(update_df), [("7", 7, "update", "w", "new", "w", "old")]
    )


def test_registry_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = queries.upsert_node_registry(spark, awkward_dir, f"{tmp_path}/first")
    quarantine = spark.read.parquet(f"{tmp_path}/first/quarantine").select(
        "node_id", "reason"
    )
    assert_same_rows(
        quarantine,
        [(5, "duplicate"), *((2**bits, "unusable") for bits in (33, 34, 35))],
    )
    second_run = registry.update_registry(
        registry.read_registry(spark, f"{tmp_path}/first/registry"),
        load_graph(spark, awkward_dir).node_index().drop("id"),
        f"{tmp_path}/second",
    )
    assert_same_rows(
        second_run.select("label", "uri", "registry_id"),
        first_run.select("label", "uri", "id"),
    )


def test_quarantined_id_is_never_reused(spark, tmp_path):
    registry_df = create_df(
        spark, [(1, "Page", "a", None), (9, None, None, None)], registry.REGISTRY_SCHEMA
    )
    for run, uris in enumerate(("a", "ab")):
        nodes_df = create_df(
            spark, [("Page", uri) for uri in uris], "label STRING, uri STRING"
        )
        assigned_df = registry.update_registry(
            registry_df, nodes_df, f"{tmp_path}/{run}"
        )
        registry_df = registry.read_registry(spark, f"{tmp_path}/{run}/registry")
    assert_same_rows(assigned_df.select("uri", "id"), [("a", 1), ("b", 10)])
