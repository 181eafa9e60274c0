"""Test redirect resolution and imports with redirect folding against hand-computed results."""

from itertools import pairwise

import pytest

from tests.compare import assert_same_rows, read_part_lines, create_df, to_sorted_rows
from tests.releases import (
    Release,
    make_category_triple,
    label,
    make_link_triple,
    redirect,
    uri,
)
from tripleloom import Dumps
from tripleloom.operators.queries import resolve_redirects
from tripleloom.operators.redirects import follow_redirects
from tripleloom.plans.importer import PAGE_STAGE, Importer
from tripleloom.plans.load_set import LoadSet
from tripleloom.plans.reconcile import ReconciliationError, reconcile


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory) -> str:
    pairs = [("Older", "Old"), ("Old", "New"), ("Gone", "Void"), ("Other", "Other")]
    links = [
        ("Other", "Older"),
        ("Other", "Old"),
        ("Old", "New"),
        ("Old", "Old"),
        ("New", "Gone"),
    ]
    release = Release(
        dump_labels=[label(name, name) for name in ("New", "Old", "Other")],
        dump_redirects=[*(redirect(*pair) for pair in pairs), "log text"],
        dump_links=[make_link_triple(*pair) for pair in [*links, ("Older", "Other")]],
        dump_categories=[make_category_triple("Older", "Things")],
    )
    return release.write_text(tmp_path_factory.mktemp("renamed"))


def test_resolves_long_redirect_chains_and_detects_cycles(strained):
    chain = [f"c{i}" for i in range(131)]
    cycle = [f"r{i}" for i in range(7)]
    pairs = [
        *pairwise(chain),
        *pairwise(["tail", *cycle, cycle[0]]),
        ("fork", "x"),
        ("fork", "y"),
    ]
    result_df = follow_redirects(
        create_df(strained, pairs * 2, "start_uri STRING, end_uri STRING"),
        create_df(strained, [("c130",), ("c5",), ("y",)], "uri STRING"),
    )
    expected = [
        *(
            (a, 1, b, "c130", 130 - i, "resolved")
            for i, (a, b) in enumerate(pairwise(chain))
        ),
        *(
            (a, 1, b, None, None, "loop")
            for a, b in pairwise(["tail", *cycle, cycle[0]])
        ),
        ("fork", 2, "x", "x", 1, "broken"),
    ]
    assert_same_rows(result_df, expected)


def test_redirects_apply_only_to_link_targets(spark, renamed_dir):
    links_df = resolve_redirects(spark, renamed_dir).select(
        "start_id", "end_id", "hops", "outcome"
    )
    expected = [
        (2, 0, 2, "recovered"),
        (2, 0, 1, "moved"),
        (1, 0, 0, "direct"),
        (1, 0, 1, "moved"),
    ]
    assert_same_rows(links_df, expected)


def test_folding_merges_aliases_into_one_node_after_resume(
    spark, renamed_dir, tmp_path
):
    output = LoadSet(spark, str(tmp_path))
    job = Importer(Dumps.find(spark, renamed_dir), output, fold_redirects=True)
    job.run([PAGE_STAGE])
    job.resume()
    page_uris = [
        line.split("\t")[0] for line in read_part_lines(tmp_path / "pagenodes")[1:]
    ]
    assert page_uris == [uri("New"), uri("Other")]
    assert_same_rows(
        job.output.relationships().drop("type"),
        [(1, 0), (1, 0), (0, 0), (0, 1), (2, 0)],
    )
    assert_same_rows(
        job.aliases(), [(uri(name), uri("New"), 0) for name in ("Old", "Older")]
    )
    unresolved_df = spark.read.parquet(f"{tmp_path}/redirects/unresolved").select(
        "uri", "status"
    )
    assert to_sorted_rows(unresolved_df) == [
        (uri("Gone"), "broken"),
        (uri("Other"), "loop"),
    ]
    assert to_sorted_rows(job.quarantine()) == [
        ("dump_redirects", "log text", "no_final_dot")
    ]


@pytest.mark.parametrize("distinct", [False, True], ids=["repeats kept", "distinct"])
def test_reconcile_accounts_for_each_folded_import_line(
    strained, renamed_dir, tmp_path, distinct
):
    dumps = Dumps.find(strained, renamed_dir)
    output = LoadSet(strained, str(tmp_path))
    Importer(dumps, output, distinct, fold_redirects=True).run()
    expected = [
        ("dump_labels", "used", 2),
        ("dump_labels", "folded", 1),
        ("dump_links", "used", 4),
        ("dump_links", "folded", 1),
        ("dump_links", "dangling", 1),
        ("dump_categories", "used", 1),
    ]
    assert_same_rows(reconcile(dumps, output, distinct, fold_redirects=True), expected)


def test_reconcile_with_folding_rejects_unfolded_import(spark, renamed_dir, tmp_path):
    dumps = Dumps.find(spark, renamed_dir)
    output = LoadSet(spark, str(tmp_path))
    Importer(dumps, output).run()
    with pytest.raises(
        ReconciliationError, match="pagenodes has 3 rows where the dumps give 2"
    ):
        reconcile(dumps, output, fold_redirects=True)
