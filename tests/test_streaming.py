"""Test that streaming results are unaffected by arrival order, duplicates and crashes."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    create_df,
    to_sorted_rows,
)
from tests.releases import (
    FEED_SCHEMA,
    START_TIME,
    build_edge_case_release,
    change,
    make_link_triple,
    topic,
    uri,
    write_rows,
)
from tripleloom.changes.page_table import PageTable
from tripleloom.plans.load_set import PAGE_NODES, RELATIONSHIP_LAYOUT, LoadSet
from tripleloom.session import clone_session
from tripleloom.sources.table import VersionedTable
from tripleloom.streaming import queries
from tripleloom.streaming.activity import EditSessions, HourlyChanges, TrendingTargets
from tripleloom.streaming.dumps import DumpIngest
from tripleloom.streaming.inbox import (
    BYTES_PER_BATCH_KEY,
    run_available_now,
    read_dump_stream,
    read_feed_stream,
)
from tripleloom.streaming.links import LinkCounts, LinksToNewPages
from tripleloom.vocabulary import LINKS, WIKI


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the sink write but before Spark commits the batch."""
    last_commit = max(checkpoint_dir.glob("commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_crashes(
    run_stream, write_batch, checkpoint_dir: Path, failing_table: VersionedTable | None
) -> None:
    """Run three micro-batches, injecting failures into the second.

    Its first commit to `failing_table`, if given, fails. It is later replayed in full.
    """
    for batch in range(3):
        write_batch(batch)
        if batch == 1 and failing_table:
            commit_patch = mock.patch.object(
                failing_table, "commit", side_effect=ConnectionError
            )
            with commit_patch, pytest.raises(
                StreamingQueryException, match="ConnectionError"
            ):
                run_stream()
        run_stream()
        if batch == 1:
            delete_last_commit(checkpoint_dir)


def deliver_feed_out_of_order(
    spark, job, failing_table: VersionedTable, folder: Path
) -> None:
    """Stream the shuffled edge-case feed, with each batch duplicating part of the previous one."""
    events = build_edge_case_release().feed

    def write_batch(batch: int) -> None:
        rows = events[batch::3] + events[batch - 1 :: 9]
        write_rows(rows, FEED_SCHEMA, folder / f"inbox/{batch}.parquet")

    def run_stream() -> None:
        run_available_now(
            job.writer(read_feed_stream(spark, f"{folder}/inbox")), f"{folder}/progress"
        )

    run_with_crashes(run_stream, write_batch, folder / "progress", failing_table)


def deliver_dumps_out_of_order(
    spark, job, dumps, failing_table: VersionedTable | None, folder: Path
) -> None:
    lines = build_edge_case_release().lines

    def write_batch(batch: int) -> None:
        for dump in dumps:
            (folder / "inbox" / dump).mkdir(parents=True, exist_ok=True)
            text = "".join(f"{line}\n" for line in lines[dump][batch::3])
            (folder / "inbox" / dump / f"{batch}.nt").write_bytes(text.encode())

    def run_stream() -> None:
        run_available_now(
            job.writer(read_dump_stream(spark, f"{folder}/inbox", *dumps)),
            f"{folder}/progress",
        )

    run_with_crashes(run_stream, write_batch, folder / "progress", failing_table)


def corrupt_partitions_except(partition: int, table_dir: Path) -> None:
    """Corrupt all partitions except `partition`, so that reading any of them fails."""
    files = [
        f
        for f in table_dir.glob("*/*/*.parquet")
        if f.parent.name != f"partition={partition}"
    ]
    assert len(files) > 2
    for file in files:
        file.write_bytes(b"spoilt")


def test_single_change_batch_reads_only_matching_link_bucket(spark, tmp_path):
    job = LinkCounts(spark, str(tmp_path))
    links = [(uri(f"P{i}"), uri("Hub")) for i in range(200)]
    job.load(create_df(spark, links, "start_uri STRING, end_uri STRING"))
    changed_df = create_df(spark, links[:1], "source_uri STRING, target_uri STRING")
    corrupt_partitions_except(
        changed_df.select(job.links.partition_by).first()[0], tmp_path / "links"
    )
    removal = change(1, 0, LINKS, "remove", make_link_triple("P0", "Hub"))
    write_rows([removal], FEED_SCHEMA, tmp_path / "inbox/0.parquet")
    run_available_now(
        job.writer(read_feed_stream(spark, f"{tmp_path}/inbox")), f"{tmp_path}/progress"
    )
    assert_same_rows(job.counts.read(), [(uri("Hub"), 200, 199)])


def test_new_page_reads_links_only_from_matching_date_partitions(spark, tmp_path):
    job = LinksToNewPages(spark, str(tmp_path))
    weekly_links = [
        change(week, week * 10_080, LINKS, "add", make_link_triple("A", "B"))
        for week in range(5)
    ]
    for batch, rows in enumerate(
        (weekly_links, [change(9, 1, WIKI, "add", topic("B"))])
    ):
        write_rows(rows, FEED_SCHEMA, tmp_path / f"inbox/{batch}.parquet")
        run_available_now(
            job.writer(read_feed_stream(spark, f"{tmp_path}/inbox")),
            f"{tmp_path}/progress",
        )
        corrupt_partitions_except(
            int(START_TIME.timestamp()) // 86_400, tmp_path / "events"
        )
    assert_same_rows(job.matches.read(), [(0, 9, uri("A"), uri("B"), 60)])


def test_backlog_is_split_into_batches_without_data_loss(spark, awkward_dir, tmp_path):
    session = clone_session(spark, {BYTES_PER_BATCH_KEY: "1"})
    events = build_edge_case_release().feed
    for part in range(3):
        write_rows(events[part::3], FEED_SCHEMA, tmp_path / f"inbox/{part}.parquet")
    job = HourlyChanges(session, f"{tmp_path}/table")
    run_available_now(
        job.writer(read_feed_stream(session, f"{tmp_path}/inbox")),
        f"{tmp_path}/progress",
    )
    assert job.table.next_version() == 3
    assert_same_rows(
        job.table.read(), run_sql_definition("hourly_changes", awkward_dir)
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = EditSessions(spark, f"{tmp_path}/table")
    session_counts = []
    for batch, minutes in enumerate(([0, 60], [30])):
        rows = [
            change(minute, minute, LINKS, "add", make_link_triple("A", "B"))
            for minute in minutes
        ]
        write_rows(rows, FEED_SCHEMA, tmp_path / f"inbox/{batch}.parquet")
        run_available_now(
            job.writer(read_feed_stream(spark, f"{tmp_path}/inbox")),
            f"{tmp_path}/progress",
        )
        session_counts.append(job.table.read().count())
    assert session_counts == [2, 1]
    assert_same_rows(
        job.table.read(),
        [(uri("A"), START_TIME, START_TIME + timedelta(hours=1), 3, 0)],
    )


def test_batch_rewrites_only_affected_sessions(spark, tmp_path):
    job = EditSessions(spark, f"{tmp_path}/table")
    for batch, minutes in enumerate((range(0, 5000, 100), [2030])):
        rows = [
            change(minute, minute, LINKS, "add", make_link_triple("A", "B"))
            for minute in minutes
        ]
        write_rows(rows, FEED_SCHEMA, tmp_path / f"inbox/{batch}.parquet")
        run_available_now(
            job.writer(read_feed_stream(spark, f"{tmp_path}/inbox")),
            f"{tmp_path}/progress",
        )
    assert to_sorted_rows(job.table.read().groupBy("adds").count()) == [(1, 49), (2, 1)]
    assert spark.read.parquet(f"{tmp_path}/table/*1-delta-*").count() == 1


@pytest.fixture(params=["small_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


# Map each job to the SQL definition of its result and an output reader taking (spark, folder).
STREAMING_JOB_CASES = {
    "ingest_dumps": ("parse_triples", lambda *args: DumpIngest(*args).triples.read()),
    "page_nodes": ("pages_joined", lambda *args: PageTable(*args).pages().drop("id")),
    "page_rels": (
        "page_rels",
        lambda spark, folder: RELATIONSHIP_LAYOUT.read(spark, f"{folder}/batch-*"),
    ),
    "change_windows": (
        "hourly_changes",
        lambda *args: HourlyChanges(*args).table.read(),
    ),
    "edit_sessions": ("edit_sessions", lambda *args: EditSessions(*args).table.read()),
    "trending_targets": (
        "trending_targets",
        lambda *args: TrendingTargets(*args).table.read(),
    ),
    "link_counts": ("link_counts", lambda *args: LinkCounts(*args).counts.read()),
    "links_to_new_pages": (
        "links_to_new_pages",
        lambda *args: LinksToNewPages(*args).matches.read(),
    ),
}
