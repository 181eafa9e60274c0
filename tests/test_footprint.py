"""Test that jobs avoid unnecessary writes and shuffles."""

import bz2
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql_definition, create_df
from tests.releases import Release, label, make_link_triple, uri
from tripleloom import Dumps, load_graph
from tripleloom.changes import feed, releases, triple_store
from tripleloom.graph import AliasResolvedGraph
from tripleloom.learning import classifier, completion, suggestions
from tripleloom.operators import bundles, frames
from tripleloom.operators.screening import KeySet
from tripleloom.operators.triples import parse_triples
from tripleloom.plans import landing, load_set, queries, reconcile
from tripleloom.session import clone_session
from tripleloom.sources import tsv
from tripleloom.sources.dumps import write_dumps
from tripleloom.streaming.replay import replay_dumps
from tripleloom.vocabulary import LINKS, PAGE_LINK


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_are_converted_to_compressed_text(spark, awkward_dir, tmp_path):
    tables = Dumps.find(spark, awkward_dir)
    assert_same_rows(
        tables.as_text(str(tmp_path), [LINKS]).lines(LINKS), tables.lines(LINKS)
    )
    (raw_size,) = tables.lines(LINKS).selectExpr("sum(octet_length(value))").first()
    assert sum(part.stat().st_size for part in tmp_path.glob("*/part-*")) < raw_size / 4


def test_changed_release_contains_each_merged_triple_once(spark, awkward_dir, tmp_path):
    dumps = Dumps.find(spark, awkward_dir)
    changes = feed.filter_valid_deliveries(feed.read_feed(spark, awkward_dir))
    actual = triple_store.write_changed_release(dumps, changes, f"{tmp_path}/direct")
    merged = triple_store.apply_changes(
        parse_triples(dumps.lines()).distinct(), changes
    )
    expected = triple_store.write_release(merged, f"{tmp_path}/merged")
    assert_same_rows(actual.lines(), expected.lines())


def test_diff_relationships_does_not_sort(spark, tmp_path):
    def write_load_set(name: str, end_ids: list[int]) -> load_set.LoadSet:
        target = load_set.LoadSet(spark, str(tmp_path / name))
        df = create_df(
            spark,
            [(0, e, "T") for e in end_ids],
            "start_id INT, end_id INT, type STRING",
        )
        for output in load_set.RELATIONSHIP_OUTPUTS:
            target.write(output, df)
        return target

    changes = releases.diff_relationships(
        write_load_set("old", [1, 2]), write_load_set("new", [2, 3])
    )
    assert "Sort" not in get_executed_plan(changes)
    assert_same_rows(changes, [(0, 1, "T", "delete"), (0, 3, "T", "create")])


def test_duplicate_count_skips_map_side_aggregation(spark):
    counts = frames.count_distinct_row_occurrences(
        create_df(spark, zip(["a", None, "b", "a", None]), "text STRING")
    )
    assert "Aggregate" not in get_executed_plan(counts).split("Exchange")[1]
    assert_same_rows(counts, [("a", 2), ("b", 1), (None, 2)])


def test_replay_writes_compressed_files(spark, awkward_dir):
    dumps, files = Dumps.find(spark, awkward_dir), []

    def collect_file_names(lines):
        file_names = lines.selectExpr("input_file_name() AS name")
        return file_names.writeStream.foreachBatch(
            lambda batch, _: files.extend(batch.collect())
        )

    replay_dumps(dumps, [LINKS], collect_file_names, instalments=2)
    assert len(files) == dumps.lines(LINKS).count()
    assert {Path(file.name).suffix for file in files} == {".gz"}


@pytest.mark.parametrize("texts", [["é a", "", "# b", "é a"], []], ids=["some", "none"])
def test_bzip2_dumps_use_small_blocks_and_preserve_all_lines(spark, tmp_path, texts):
    dumps = write_dumps(
        {LINKS: create_df(spark, zip(texts), "value STRING")}, str(tmp_path), "bzip2"
    )
    archives = [part.read_bytes() for part in (tmp_path / LINKS).iterdir()]
    assert all(archive.startswith(b"BZh1") for archive in archives)
    assert sorted(bz2.decompress(b"".join(archives)).decode().splitlines()) == sorted(
        texts
    )
    assert_same_rows(dumps.lines(LINKS).select("value"), zip(texts))
    assert [entry.name for entry in tmp_path.iterdir() if entry.is_dir()] == [LINKS]


def test_ingest_summary_skips_map_side_aggregation(spark, empty_dir, tmp_path):
    summary = landing.ingest(Dumps.find(spark, empty_dir), str(tmp_path))
    assert "Aggregate" not in get_executed_plan(summary).split("Exchange")[-1]


def test_end_uri_is_not_reshuffled_after_lookup(strained, awkward_dir):
    graph = load_graph(strained, awkward_dir)
    pairs = create_df(strained, [("a", "b")], "start_uri STRING, end_uri STRING")
    plan = get_executed_plan(
        reconcile._with_outcome(pairs, PAGE_LINK, graph).select("outcome")
    )
    assert "end_uri" not in plan[: plan.index("Exchange hashpartitioning(start_uri")]


def test_mark_suspects_does_not_shuffle_input_by_key(strained):
    keys = strained.range(0, 2000, 20)
    df = strained.range(2000).toDF("other")
    flagged = KeySet(keys, "id").mark_suspects(df, "other", "is_suspect")
    assert (
        "hashpartitioning(other" not in get_executed_plan(flagged)
        and flagged.count() == 2000
    )
    assert flagged.filter("is_suspect AND other % 20 = 0").count() == 100
    assert flagged.filter("is_suspect").count() < 160


def test_votes_are_partitioned_by_page_before_pivoting(strained):
    labels = create_df(strained, [(1, 0), (2, None)], "page BIGINT, label INT")
    traits = create_df(
        strained, [(1, 9, 0), (2, 9, 0)], "page BIGINT, trait BIGINT, kind INT"
    )
    features = classifier._build_vote_features(labels, traits, kinds=1, classes=2)
    assert (
        "Exchange"
        not in get_executed_plan(features).split("HashAggregate(keys=[page")[1]
    )
    assert_same_rows(features, [(1, 0, 0.0, 0.0), (2, None, 0.5, 0.0)])


def get_input_suffixes(query, spark, data_dir: str, monkeypatch) -> set[str]:
    """Return the suffixes of the files `query` passes to its importer, without running it."""
    original_run = queries.Importer.run

    class ImportAborted(Exception):
        pass

    def intercept_run(job, *args, **kwargs):
        if job.spark is not isolated_session:
            return original_run(job, *args, **kwargs)
        raise ImportAborted(
            {Path(name).suffix for name in job.dumps.lines().inputFiles()}
        )

    isolated_session = spark.newSession()
    monkeypatch.setattr(queries.Importer, "run", intercept_run)
    with pytest.raises(ImportAborted) as exc_info:
        query(isolated_session, data_dir)
    return exc_info.value.args[0]


def test_import_folding_redirects_reads_compressed_text(spark, empty_dir, monkeypatch):
    suffixes = get_input_suffixes(
        queries.import_folding_redirects, spark, empty_dir, monkeypatch
    )
    assert suffixes == {".gz"}


def test_export_merged_files_reads_compressed_text(spark, empty_dir, monkeypatch):
    assert get_input_suffixes(
        queries.export_merged_files, spark, empty_dir, monkeypatch
    ) == {".gz"}


def test_import_graph_reads_compressed_text(spark, empty_dir, monkeypatch):
    assert get_input_suffixes(queries.import_graph, spark, empty_dir, monkeypatch) == {
        ".gz"
    }


def test_import_with_page_properties_resolves_endpoints_once(
    spark, awkward_dir, tmp_path
):
    plans = {}

    class PlanRecordingLoadSet(load_set.LoadSet):
        def write(self, output, df):
            plans[output] = get_executed_plan(df)

    dumps = Dumps.find(spark, awkward_dir)
    output = PlanRecordingLoadSet(spark, str(tmp_path))
    queries.Importer(dumps, output, page_properties=lambda graph: graph.page_uris).run()
    assert not any(
        "Join" in plans[rel_output] for rel_output in load_set.RELATIONSHIP_OUTPUTS
    )


@pytest.mark.parametrize("rows_per_bundle", [4, 1000])
def test_suggestion_candidates_are_not_shuffled(spark, rows_per_bundle):
    session = clone_session(spark, {bundles.ROWS_PER_BUNDLE: str(rows_per_bundle)})
    known, traits, hints, excluded = (
        create_df(session, rows, "page BIGINT, item BIGINT")
        for rows in (
            [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8)],
            [(page, 0) for page in range(1, 6)],
            [(1, 7), (4, 9), (6, 9)],
            [(5, 7)],
        )
    )
    suggestions_df = suggestions.suggest(known, [traits], 2, [hints], excluded)
    assert "hashpartitioning(page" not in get_executed_plan(suggestions_df)
    assert_same_rows(
        suggestions_df,
        [
            (3, 8, 1 / 6, 1),
            (4, 7, 2 / 6, 1),
            (4, 9, 1 / 4, 2),
            (5, 8, 1 / 6, 1),
            (6, 9, 1 / 4, 1),
        ],
    )


def test_known_links_are_colocated_by_page(strained, tmp_path):
    names = [f"P{i}" for i in range(20)]
    release = Release(
        dump_labels=[label(name, name) for name in names],
        dump_links=[make_link_triple(start, end) for start in names for end in names],
    )
    graph = load_graph(strained, release.write_tables(tmp_path))
    known_links, _ = completion._split(graph, PAGE_LINK, held_out=0)
    assert known_links.count() == 20 * 19
    assert known_links.selectExpr("page", "input_file_name()").distinct().count() <= 22


def test_alias_resolved_links_drop_start_uri_after_lookup(strained, tmp_path):
    raw_links = [
        make_link_triple("A", "Alias"),
        make_link_triple("Alias", "Alias"),
        make_link_triple("Alias", "B"),
    ]
    release = Release(
        dump_labels=[label("A", "A"), label("B", "B")], dump_links=raw_links
    )
    aliases = create_df(
        strained, [(uri("Alias"), uri("A"))], "uri STRING, final_uri STRING"
    )
    graph = AliasResolvedGraph(
        load_graph(strained, release.write_tables(tmp_path)), aliases
    )
    links = graph.relationships(PAGE_LINK).select("start_id", "end_id")
    plan = get_executed_plan(links)
    assert "start_uri" not in plan[: plan.index("Exchange hashpartitioning(end_uri")]
    assert_same_rows(links, [(0, 0), (0, 1)])


@pytest.mark.parametrize(
    ("ids", "has_gap"), [([1, 2, 3, 3, None], False), ([1, 3, 3], True)]
)
def test_endpoint_check_joins_only_when_ids_have_a_gap(spark, ids, has_gap):
    pairs = [(1, 3), (1, 2), (0, 1), (3, 4), (None, 1), (1, None)]
    relationships = create_df(spark, pairs, "start_id BIGINT, end_id BIGINT")
    unresolved = reconcile._find_unresolved_relationships(
        relationships, create_df(spark, zip(ids), "id BIGINT")
    )
    assert ("Join" in get_executed_plan(unresolved)) == has_gap
    assert_same_rows(
        unresolved.select("start_id", "end_id"), pairs[1 if has_gap else 2 :]
    )


def test_tsv_describe_skips_map_side_aggregation(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text("id\turi\n1\ta\n1\ta\n2\n")
    summary = tsv.describe(spark, {"nodes": str(tmp_path / "nodes.csv")})
    assert "Aggregate" not in get_executed_plan(summary).split("Exchange")[-1]
    assert_same_rows(summary, [("nodes", "id\turi", 3, 2, 1, 1, 2)])


def test_parsed_lines_are_staged_with_zstd_compression(spark, awkward_dir):
    dumps = Dumps.find(spark, awkward_dir)
    lines = landing.StagedDumps(dumps).lines(LINKS)
    assert {Path(name).suffixes[-2] for name in lines.inputFiles()} == {".zstd"}
    assert lines.count() == dumps.lines(LINKS).count()
