"""End-to-end import tests covering text input, failure recovery and output validation."""

import bz2
import gzip
import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.compare import assert_same_rows, read_part_lines, to_sorted_rows
from tests.releases import (
    Release,
    address,
    label,
    make_link_triple,
    build_tiny_release,
    topic,
    uri,
)
from tripleloom import Dumps, Vocabulary
from tripleloom.cli import main
from tripleloom.operators.queries import page_rels, parse_triples
from tripleloom.plans import importer
from tripleloom.plans.importer import ChangedInputError, Importer, run_import
from tripleloom.plans.landing import ingest
from tripleloom.plans.load_set import (
    CATEGORY_RELS,
    ONTOLOGY_NODES,
    OUTPUTS,
    PAGE_RELS,
    LoadSet,
)
from tripleloom.plans.reconcile import ReconciliationError, reconcile


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    return build_tiny_release().write_text(tmp_path_factory.mktemp("dumps"))


@pytest.fixture(scope="module")
def undisturbed(spark, input_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("graph")
    run_import(spark, input_dir, str(folder))
    return folder


@pytest.fixture
def finished(undisturbed, tmp_path) -> Path:
    return shutil.copytree(
        undisturbed, tmp_path / "graph", ignore=shutil.ignore_patterns("*.crc")
    )


def create_importer(spark, input_dir: str, folder: Path) -> Importer:
    return Importer(Dumps.text(spark, input_dir), LoadSet(spark, str(folder)))


def read_sorted_output(folder: Path) -> dict[str, list[str]]:
    lines = {
        output.folder: read_part_lines(folder / output.folder) for output in OUTPUTS
    }
    return {name: [header, *sorted(rows)] for name, (header, *rows) in lines.items()}


def files_in(folder: Path, pattern: str = "**/*") -> dict[Path, bytes]:
    return {
        f.relative_to(folder): f.read_bytes()
        for f in folder.glob(pattern)
        if f.is_file()
    }


def test_import_writes_expected_files(undisturbed):
    assert read_sorted_output(undisturbed) == {
        "pagenodes": [
            "uri\tid\tl:label\twiki_url\ttitle",
            f'{uri("Alpha")}\t0\tPage\t{address("Alpha")}\tThe \\"A\\"   "B" ',
            f"{uri('Beta')}\t1\tPage\t{address('Beta')}\t",
            f"{uri('Cpp')}\t2\tPage\t\tC++",
        ],
        "pagerels": [
            "start\tend\ttype",
            "0\t1\tHAS_LINK",
            "0\t1\tHAS_LINK",
            "1\t1\tHAS_LINK",
        ],
        "categorynodes": [
            "id\tl:label\turi\ttitle",
            f"3\tCategory\t{uri('Category:Greek_letters')}\tGreek letters",
            f"4\tCategory\t{uri('Category:Lonely')}\tLonely",
        ],
        "categoryrels": [
            "start\tend\ttype",
            "3\t0\tHAS_CATEGORY",
            "4\t3\tHAS_CATEGORY",
        ],
        "ontologynodes": [
            "id\tl:label\turi\ttitle",
            "5\tOntology\thttp://kb.example/ontology/\t",
            "6\tOntology\thttp://kb.example/ontology/Soccer_Club\tSoccer Club",
        ],
        "ontologyrels": ["start\tend\ttype", "6\t1\tHAS_ONTOLOGY"],
    }


def test_malformed_lines_are_quarantined_with_source_dump(
    spark, input_dir, undisturbed
):
    assert_same_rows(
        create_importer(spark, input_dir, undisturbed).quarantine(),
        [
            ("dump_wiki", topic("Bad")[:-2], "no_final_dot"),
            ("dump_categories", "log text", "no_final_dot"),
        ],
    )


def test_import_fails_before_writing_if_any_output_exists(spark, input_dir, tmp_path):
    (tmp_path / "ontologyrels").mkdir()
    with pytest.raises(FileExistsError, match="ontologyrels"):
        run_import(spark, input_dir, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["ontologyrels"]


def test_jobs_fail_before_writing_if_a_dump_is_missing(spark, finished, tmp_path):
    incomplete_dir = build_tiny_release().write_text(tmp_path / "dumps")
    (tmp_path / "dumps/dump_types.nt").unlink()
    files_before = files_in(finished)
    with pytest.raises(FileNotFoundError, match="dump_types"):
        create_importer(spark, incomplete_dir, finished).replace()
    with pytest.raises(FileNotFoundError, match="dump_types"):
        ingest(Dumps.text(spark, incomplete_dir), str(tmp_path / "triples"))
    assert files_in(finished) == files_before
    assert not (tmp_path / "triples").exists()


@pytest.mark.parametrize(
    ("failing", "kept"), [(PAGE_RELS, 0), (CATEGORY_RELS, 1), (ONTOLOGY_NODES, 2)]
)
def test_resume_reruns_only_incomplete_stages(
    spark, input_dir, undisturbed, tmp_path, failing, kept
):
    class FailingLoadSet(LoadSet):
        def write(self, output, df):
            super().write(output, df.limit(1) if output == failing else df)
            if output == failing:
                raise ConnectionError

    folder = tmp_path / "graph"
    with pytest.raises(ConnectionError):
        Importer(Dumps.text(spark, input_dir), FailingLoadSet(spark, str(folder))).run()
    completed_dirs = [
        folder / output.folder
        for stage in importer.STAGES[:kept]
        for output in stage.outputs
    ]
    files_before = list(map(files_in, completed_dirs))
    assert create_importer(spark, input_dir, folder).resume() == importer.STAGES[kept:]
    assert list(map(files_in, completed_dirs)) == files_before
    assert read_sorted_output(folder) == read_sorted_output(undisturbed)
    assert not create_importer(spark, input_dir, folder).resume()


def test_replace_archives_only_the_previous_import(spark, finished, tmp_path):
    LoadSet(spark, str(finished)).merge_files()
    (finished / "categoryrels-stage").mkdir()
    for unrelated_file in ("keep.txt", "other.csv", "ids", "redirects"):
        (finished / unrelated_file).write_text("kept")
    previous_output = read_sorted_output(finished)
    next_dir = Release(dump_labels=[label("Gamma", "G")]).write_text(tmp_path / "next")
    run_import(spark, next_dir, str(tmp_path / "fresh"))

    create_importer(spark, next_dir, finished).replace()
    (archive,) = (tmp_path / "graph-archive").iterdir()
    assert read_sorted_output(archive) == previous_output
    assert (archive / "page_nodes.csv").is_file()
    remaining = {entry.name for entry in finished.iterdir()} - {
        output.folder for output in OUTPUTS
    }
    assert remaining == {
        "keep.txt",
        "other.csv",
        "ids",
        "redirects",
        "quarantine",
        "_finished",
    }
    assert read_sorted_output(finished) == read_sorted_output(tmp_path / "fresh")

    create_importer(spark, next_dir, finished).replace()
    assert read_sorted_output(finished) == read_sorted_output(tmp_path / "fresh")
    assert (finished / "keep.txt").read_text() == "kept"


def test_each_line_is_read_once_with_hot_key_detection(strained, input_dir, tmp_path):
    read_count = strained.sparkContext.accumulator(0)
    count_read = udf(lambda line: read_count.add(1) or line).asNondeterministic()

    class CountingDumps(Dumps):
        def _lines(self, dump):
            return super()._lines(dump).withColumn("value", count_read("value"))

    Importer(
        CountingDumps.text(strained, input_dir), LoadSet(strained, str(tmp_path))
    ).run()
    assert read_count.value == sum(map(len, build_tiny_release().lines.values()))


def test_failed_replace_preserves_the_previous_import(spark, finished, tmp_path):
    next_dir = build_tiny_release().write_text(tmp_path / "next")
    (tmp_path / "next/dump_types.nt").unlink()
    # Simulate a corrupt dump with a truncated gzip file.
    (tmp_path / "next/dump_types.nt.gz").write_bytes(
        gzip.compress(b"line\n" * 9999)[:-20]
    )
    files_before = files_in(finished)
    with pytest.raises(Exception, match="dump_types"):
        create_importer(spark, next_dir, finished).replace()
    assert files_in(finished) == files_before
    assert not (tmp_path / "graph-archive").exists()


def test_resume_rejects_changed_dumps_or_options(spark, input_dir, tmp_path):
    folder = tmp_path / "graph"
    initial_job = create_importer(spark, input_dir, folder)
    initial_job.run([importer.PAGE_STAGE])
    files_before = files_in(folder)
    changed_release = build_tiny_release()
    changed_release.lines["dump_types"].pop()
    with pytest.raises(ChangedInputError, match="input: dump_types$"):
        create_importer(
            spark, changed_release.write_text(tmp_path / "other"), folder
        ).resume()
    with pytest.raises(ChangedInputError, match="input: distinct$"):
        Importer(initial_job.dumps, initial_job.output, distinct=True).resume()
    assert files_in(folder) == files_before


def test_cli_preserves_ids_across_releases_and_writes_diff(spark, tmp_path):
    release = build_tiny_release()
    release.registry = [
        (70, "Page", uri("Beta"), None),
        (80, "Page", uri("Beta"), None),
    ]
    tables = release.write_tables(tmp_path / "tables")
    release.lines["dump_labels"][1:] = [label("Beta", "B"), label("Delta", "D")]
    release.lines["dump_links"][2:] = [make_link_triple("Delta", "Beta")]
    next_dir = release.write_text(tmp_path / "next")

    main(
        [
            "import",
            tables,
            f"{tmp_path}/one",
            "--registry",
            f"{tables}/node_registry.parquet",
        ]
    )
    main(
        [
            "import",
            next_dir,
            f"{tmp_path}/two",
            "--registry",
            f"{tmp_path}/one/ids/registry",
        ]
    )
    main(["diff", f"{tmp_path}/one", f"{tmp_path}/two", f"{tmp_path}/changes"])
    assert {
        f.name: read_part_lines(f)[1:] for f in (tmp_path / "changes").iterdir()
    } == {
        "inserted": [f"{uri('Delta')}\t87\tPage\t\tD"],
        "updated": [f"{uri('Beta')}\t70\tPage\t{address('Beta')}\tB"],
        "deleted": [f"{uri('Cpp')}\t86\tPage\t\tC++"],
        "creates": ["87\t70\tHAS_LINK"],
        "deletes": ["70\t70\tHAS_LINK"],
    }
    assert create_importer(spark, next_dir, tmp_path / "two").quarantine().count() == 2
    rejected = spark.read.parquet(f"{tmp_path}/one/ids/quarantine")
    assert to_sorted_rows(rejected.select("node_id")) == [(80,)]


def test_deliver_applies_settings_and_validates_target_first(
    spark, undisturbed, tmp_path
):
    lines = build_tiny_release().lines
    for dump in lines:
        archive = bz2.compress("\n".join(lines[dump]).encode())
        (tmp_path / f"{dump[5:]}_en.nt.bz2").write_bytes(archive)
    settings = {
        "files": {dump: f"{dump[5:]}_en" for dump in lines},
        "headers": {"uri": "resource"},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    with pytest.raises(SystemExit, match="is no folder"):
        main(
            [
                "deliver",
                str(tmp_path),
                f"{tmp_path}/graph",
                f"{tmp_path}/settings.json/loader",
            ]
        )
    assert not (tmp_path / "graph").exists()

    main(["deliver", str(tmp_path), f"{tmp_path}/graph", f"{tmp_path}/loader"])
    main(["check", str(tmp_path), f"{tmp_path}/graph"])
    for output, (header, *rows) in zip(
        OUTPUTS, read_sorted_output(undisturbed).values(), strict=True
    ):
        actual_header, *actual_rows = (
            (tmp_path / "loader" / output.merged_file).read_text().splitlines()
        )
        assert (actual_header, sorted(actual_rows)) == (
            header.replace("uri", "resource"),
            rows,
        )
    assert page_rels(spark, str(tmp_path)).count() == 3


def test_ingested_table_gives_same_results_as_dumps(
    spark, input_dir, undisturbed, tmp_path
):
    table_path = f"{tmp_path}/table"
    ingest(Dumps.text(spark, input_dir), table_path)
    job = Importer(Dumps.find(spark, table_path), LoadSet(spark, f"{tmp_path}/graph"))
    job.run()
    assert read_sorted_output(tmp_path / "graph") == read_sorted_output(undisturbed)
    assert job.quarantine().count() == 2
    for query in (page_rels, parse_triples):
        assert_same_rows(query(spark, table_path), query(spark, input_dir))


def test_reconcile_reports_every_type_of_corruption(spark, input_dir, finished):
    # Simulate corrupt output files.
    (finished / "pagerels/part-99999").write_text("0\t77\tHAS_LINK\n")
    (finished / "categorynodes/part-99999").write_text("0\tCategory\tx\n")
    (finished / "ontologyrels/part-00000").unlink()
    with pytest.raises(ReconciliationError) as exc_info:
        reconcile(Dumps.text(spark, input_dir), LoadSet(spark, str(finished)))
    assert set(str(exc_info.value).split("; ")) == {
        "pagerels has 1 rows with an end that is no node",
        "pagerels has 4 rows where the dumps give 3",
        "categorynodes has 1 rows with a wrong number of fields",
        "categorynodes has 3 rows where the dumps give 2",
        "ontologyrels does not have its header once, first",
        "1 node ids are missing, negative or given more than once",
    }


def test_cli_imports_compressed_dumps_with_standard_vocabulary(
    spark, undisturbed, tmp_path, capsys
):
    standard_vocab = Vocabulary().changed(base="http://kb.example")
    file_args = []
    for dump, lines in build_tiny_release().lines.items():
        text = "\r\n".join(lines)
        for predicate in ("primary_topic", "label", "type", "subject", "broader"):
            text = text.replace(
                getattr(Vocabulary(), predicate), getattr(standard_vocab, predicate)
            )
        (tmp_path / f"{dump}_en.nt.bz2").write_bytes(bz2.compress(text.encode()))
        file_args += [f"--{dump.removeprefix('dump_')}", f"{dump}_en.nt.bz2"]
    args = [
        str(tmp_path),
        str(tmp_path / "graph"),
        "--base",
        "http://kb.example",
        *file_args,
    ]

    main(["import", *args])
    main(["check", *args])
    main(["merge", str(tmp_path / "graph"), "--to", str(tmp_path / "loader")])
    assert "dangling" in capsys.readouterr().out
    assert read_sorted_output(tmp_path / "graph") == read_sorted_output(undisturbed)
    for output in OUTPUTS:
        merged_lines = (
            (tmp_path / "loader" / output.merged_file).read_text().splitlines()
        )
        assert merged_lines == read_part_lines(tmp_path / "graph" / output.folder)
    with pytest.raises(SystemExit, match="refusing to write over"):
        main(["import", *args])


def test_cli_runs_query_by_name(spark, tmp_path):
    tables = build_tiny_release().write_tables(tmp_path / "tables")
    main(["run", "weighted_links", tables, str(tmp_path / "out")])
    header, *rows = read_part_lines(tmp_path / "out/written")
    assert (header, sorted(rows)) == (
        "start\tend\ttype\tweight",
        ["0\t1\tHAS_LINK\t2", "1\t1\tHAS_LINK\t1"],
    )
    assert spark.read.parquet(str(tmp_path / "out/result")).count() == 2


def test_cli_options_control_deduplication_types_and_titles(spark, input_dir, tmp_path):
    args = [input_dir, str(tmp_path), "--distinct", "--language", "any", "--keep-plus"]
    main(["import", *args, "--subcategory-type", "HAS_SUBCATEGORY"])
    main(["check", *args])
    output_rows = {
        name: rows for name, (_, *rows) in read_sorted_output(tmp_path).items()
    }
    titles = [row.split("\t")[-1] for row in output_rows["pagenodes"]]
    assert titles == [r'The \"A\" + "B" ', "", "C++", "Titel"]
    assert output_rows["pagerels"] == ["0\t1\tHAS_LINK", "1\t1\tHAS_LINK"]
    assert output_rows["categoryrels"] == [
        "4\t0\tHAS_CATEGORY",
        "5\t4\tHAS_SUBCATEGORY",
    ]


def test_queries_use_vocabulary_file_in_dump_directory(spark, tmp_path):
    release = build_tiny_release()
    for lines in release.lines.values():
        lines[:] = [
            line.replace("kb.example/ontology", "other.example/terms") for line in lines
        ]
    folder = release.write_text(tmp_path)
    assert page_rels(spark, folder).count() == 0
    (tmp_path / "vocabulary.json").write_text(
        '{"ontology_namespace": "http://other.example/terms/"}'
    )
    assert_same_rows(
        page_rels(spark, folder).select("start_id", "end_id"), [(0, 1), (0, 1), (1, 1)]
    )
