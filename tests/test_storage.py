"""Test scratch storage, TSV directories, file merging and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows, read_part_lines, create_df
from tripleloom.session import run_concurrently, clone_session
from tripleloom.sources import scratch, single_file, tsv
from tripleloom.sources.table import VersionedTable, hash_bucket
from tripleloom.sources.tsv import Field, TsvLayout

LAYOUT = TsvLayout(
    Field("id", "bigint"), Field("note", optional=True), Field("text", heading="t:text")
)
SCHEMA = "id BIGINT, note STRING, text STRING"
ROWS = [
    (1, None, ""),
    (2, ' "a\\" ', "é\u2028 "),
    (2, ' "a\\" ', "é\u2028 "),
    (3, "#", "x" * 100_000),
]


def test_staged_tables_are_written_under_checkpoint_folder(spark):
    staged = scratch.Staged(spark.range(3))
    files = [Path(name.removeprefix("file:")) for name in staged.rows.inputFiles()]
    assert all(
        file.is_relative_to(scratch.get_checkpoint_folder(spark).removeprefix("file:"))
        for file in files
    )
    staged.discard()
    assert not any(file.exists() for file in files)


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_scratch(spark):
        temp_dfs = run_concurrently(spark, *[lambda: scratch.stage(outer_df)] * 2)
        files = [
            name.removeprefix("file:") for df in temp_dfs for name in df.inputFiles()
        ]
    assert files and not any(Path(name).exists() for name in files)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_gets_checkpoint_folder_without_being_modified():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = scratch.get_checkpoint_folder(
        SimpleNamespace(conf={}, sparkContext=context)
    )
    assert Path(folder.removeprefix("file:")).is_dir()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd texts", "no rows"])
def test_tsv_folder_round_trip(spark, tmp_path, rows):
    LAYOUT.write(create_df(spark, rows, SCHEMA).repartition(3), str(tmp_path / "out"))
    header, *lines = read_part_lines(tmp_path / "out")
    assert header == "id\tnote\tt:text"
    assert sorted(lines) == [
        f"{row_id}\t{note or ''}\t{text}" for row_id, note, text in rows
    ]
    assert_same_rows(LAYOUT.read(spark, str(tmp_path / "out")), rows)


def test_describe_reports_tsv_file_statistics(spark, tmp_path):
    (tmp_path / "f").write_text("x\tid\na\t7\na\t7\nb\t3\textra\nx\tid\n")
    (tmp_path / "empty").touch()
    stats_df = tsv.describe(
        spark, {name: str(tmp_path / name) for name in ("f", "empty")}
    )
    assert_same_rows(
        stats_df, [("f", "x\tid", 4, 3, 1, 3, 7), ("empty", "", 0, 0, 0, None, None)]
    )


@pytest.mark.parametrize(
    "assemble",
    [
        single_file.write_at_offsets,
        single_file.concatenate_blocks,
        single_file.fetch_and_write_at_offsets,
    ],
)
def test_merge_strategies_combine_parts_into_single_file(spark, tmp_path, assemble):
    # Unlike the default local file system, RawLocalFileSystem supports concat, as HDFS does.
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    LAYOUT.write(create_df(spark, ROWS, SCHEMA).repartition(3), str(tmp_path / "parts"))
    header, *lines = read_part_lines(tmp_path / "parts")
    assemble(
        clone_session(spark, raw_fs_conf),
        str(tmp_path / "parts"),
        str(tmp_path / "merged"),
    )
    merged_header, *merged_lines, trailing = (
        (tmp_path / "merged").read_bytes().decode().split("\n")
    )
    assert (merged_header, sorted(merged_lines), trailing) == (
        header,
        sorted(lines),
        "",
    )
    assert read_part_lines(tmp_path / "parts") == [header, *lines]


def test_merge_rejects_existing_target_and_incomplete_source(spark, tmp_path):
    (tmp_path / "taken").write_text("kept")
    with pytest.raises(FileExistsError):
        single_file.merge_folder(spark, str(tmp_path), str(tmp_path / "taken"))
    with pytest.raises(FileNotFoundError):
        single_file.merge_folder(spark, str(tmp_path), str(tmp_path / "new"))


def test_cluster_merge_requires_folder_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    cluster = spark.newSession()
    is_writable = single_file.writable_by_tasks
    monkeypatch.setattr(
        single_file, "_runs_in_one_process", lambda session: session is not cluster
    )
    single_file.require_mergeable(cluster, str(tmp_path))
    monkeypatch.setattr(
        single_file,
        "writable_by_tasks",
        lambda _, path: is_writable(spark, f"/elsewhere{path}"),
    )
    with pytest.raises(OSError, match="executors do not share"):
        single_file.require_mergeable(cluster, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_lookup_finds_rows_written_before_bucketing(spark, tmp_path):
    path = str(tmp_path)
    VersionedTable(spark, path, "id BIGINT", ["id"]).commit(spark.range(20))
    bucket_expr = hash_bucket(spark, path, "id")
    table = VersionedTable(spark, path, "id BIGINT", ["id"], partition_by=bucket_expr)
    table.commit(spark.range(20, 40))
    assert_same_rows(table.read(matching=spark.range(19, 21)), [(19,), (20,)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    schema = "key INT, value INT"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
    states = [{}]
    for version in range(6):
        upserts = {key: version for key in (version, version + 1, 50)}
        deletes = [version - 1, 50] if version % 2 else []
        table.commit(
            create_df(spark, upserts.items(), schema),
            create_df(spark, [(k,) for k in deletes], "key INT"),
        )
        states.append(
            {k: v for k, v in states[-1].items() if k not in deletes} | upserts
        )
    for version, state in enumerate(states):
        assert_same_rows(table.read(before=version), state.items())
    assert_same_rows(
        table.read(matching=create_df(spark, [(50,), (0,)], "key INT")), [(50, 5)]
    )
    assert list(tmp_path.glob("*snapshot*"))


@pytest.mark.parametrize("key", [["id"], []], ids=["upserts", "appends"])
def test_compaction_does_not_rewrite_large_old_commit(spark, tmp_path, key):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", key, compact_after=3)
    table.commit(spark.range(50_000))
    for i in range(5):
        table.commit(spark.range(-i - 1, -i), spark.range(i, i + 1) if key else None)
    assert (
        len({Path(name).parent for name in table.read().inputFiles()})
        <= table.compact_after
    )
    assert not list(tmp_path.glob("*snapshot*"))
    assert_same_rows(
        table.read(), zip([*range(-5, 0), *range(5 if key else 0, 50_000)])
    )


def test_table_ignores_duplicate_version_and_failed_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    table.commit(spark.range(2), version=0)
    table.commit(spark.range(9), version=0)
    table.commit(spark.range(9), version=1)
    next(tmp_path.glob("_commits/000000000001-*")).unlink()
    table.commit(spark.range(1), version=1)
    assert_same_rows(table.read(), [(0,), (1,), (0,)])
