"""Tests that shared lines, however frequent, are kept only in the last document containing them."""

import random
import re
from collections import defaultdict

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)
from tripleloom.llm.line_dedup import apply_bitmaps, dedup_lines, build_keep_bitmaps

RESULT_COLUMNS = ["document.doc_id", "n_lines", "n_dropped", "kept_text"]


def deduplicate_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return results


def test_dedup_matches_brute_force_on_skewed_data(strained):
    rng = random.Random(0)
    hot_line = "All rights are reserved by the made-up owner of this page"
    line_pool = [generate_text(i, 12) for i in range(150)]
    line_pool += ["é" * 39, "é" * 40, "É" * 40, "🙂Z" * 20, "", "short"]

    def generate_line() -> str:
        text = hot_line if rng.random() < 0.4 else rng.choice(line_pool)
        indent = rng.choice(["", " \t", "\u00a0"])
        return indent + rng.choice([text, text.upper(), text + "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.choice([1, 3, 9])))
        for _ in range(400)
    ]
    long_text = "\n".join(generate_line() for _ in range(300))
    rows = [
        *enumerate([long_text, *EDGE_CASE_TEXTS, *texts]),
        (0, long_text),
        (20, hot_line),
        (None, hot_line),
    ]
    docs = create_df(
        strained,
        [(*row, 1, 2) for row in rows],
        f"{DOCUMENT_SCHEMA}, keep int, document int",
    )
    assert_same_rows(
        dedup_lines(docs).select(RESULT_COLUMNS), deduplicate_lines_brute_force(rows)
    )


def test_dedup_thresholds_are_five_documents_and_forty_code_points(spark):
    in_four_docs = "a" * 40
    in_five_docs = "b" * 40
    short_line = "c" * 39
    texts = [f"{in_four_docs}\n{in_four_docs}\n{in_five_docs}\n{short_line}"] * 4 + [
        f"{in_five_docs}\n{short_line}\n{in_five_docs}"
    ]
    expected = [
        (i, 4, 1, f"{in_four_docs}\n{in_four_docs}\n{short_line}") for i in range(4)
    ] + [(4, 3, 0, texts[4])]
    assert_same_rows(
        dedup_lines(documents(spark, texts)).select(RESULT_COLUMNS), expected
    )


def test_bitmaps_omit_all_ones_words_and_avoid_python_udfs(spark):
    docs = documents(spark, ["\n" * 129 + "x" * 40, "x" * 40])
    bitmaps = build_keep_bitmaps(docs, min_docs=2)
    plan = get_executed_plan(apply_bitmaps(docs, bitmaps))
    assert "rangepartitioning(hash" in plan
    assert not re.search(r"Python|Arrow|Pandas|hashpartitioning\(hash", plan)
    assert [(row.doc_id, row.keep) for row in bitmaps.collect()] == [(0, {2: ~0b10})]


def test_unchanged_documents_bypass_join_without_python_udfs(strained):
    docs = documents(
        strained, ["x" * 40] * 5 + [generate_text(i, 12) for i in range(200)]
    )
    result_df = dedup_lines(docs)
    assert "LeftAnti" in get_executed_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        deduplicate_lines_brute_force(to_sorted_rows(docs.select("doc_id", "text"))),
    )


def test_empty_input_returns_no_rows(spark, strained):
    for session in (spark, strained):
        assert (
            to_sorted_rows(dedup_lines(documents(session, [])).select(RESULT_COLUMNS))
            == []
        )
