"""Tests that each stage removes the bad data injected for it and clean documents get packed."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import create_df, to_sorted_rows
from tests.llm.corpus import get_reference_token_ids, generate_text
from tripleloom.llm import queries
from tripleloom.llm.tokens import Tokenizer
from tripleloom.sources.scratch import stage

FOOTER = generate_text(100, 15)
QUESTION = generate_text(101, 14)
CLEAN_TEXTS = {i: generate_text(i, 300) for i in range(8)}
TEXTS = {
    **{i: f"{text}\n{FOOTER}" for i, text in CLEAN_TEXTS.items()},
    10: None,
    11: "12345 !!!",
    12: CLEAN_TEXTS[0].replace(" ", "  "),
    13: f"{CLEAN_TEXTS[1]} more",
    14: f"{generate_text(14, 100)} {QUESTION}",
}


def write_tables(data_dir, texts: dict[int, str | None]) -> str:
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.array(["aa"] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [text and len(text) for text in texts.values()], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_data_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, TEXTS)
    docs = input_df = queries.read_table(spark, data_dir, "documents")
    remaining_bad_ids = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        remaining_bad_ids.append(
            {doc_id for (doc_id,) in docs.select("doc_id").collect()}
            - CLEAN_TEXTS.keys()
        )
    assert remaining_bad_ids == [{12, 13, 14}, {12, 13, 14}, {14}, set()]
    expected = [
        (i, text, "aa", None, len(text))
        for i, text in (CLEAN_TEXTS | {7: TEXTS[7]}).items()
    ]
    assert to_sorted_rows(docs) == expected


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    long_text = generate_text(20, 30_000)
    texts = [
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, CLEAN_TEXTS[2]),
    ]
    extra_cols = [
        "document",
        "score",
        "keep",
        "hash",
        "fingerprint",
        "spans",
        "n_hit",
        "ids",
        "start",
    ]
    rows = [
        (i, text, "aa" if i == 1 else None, None, None, *extra_cols)
        for i, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = create_df(
        spark, rows, ", ".join([schema, *(f"{name} string" for name in extra_cols)])
    )
    all_ids = [1, 1, 2, 3, 4, None]
    expected_ids_by_stage = [[1, 1, 2, None], all_ids, [1, 1, 2, 3], all_ids]
    for (_, stage_fn), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = stage_fn(spark, docs, data_dir)
        assert result_df.columns == docs.columns
        assert to_sorted_rows(result_df.select("doc_id", *extra_cols)) == [
            (i, *extra_cols) for i in ids
        ]
    pieces = corpus_pipeline.pack(spark, docs, data_dir).filter("start = 0")
    assert to_sorted_rows(pieces.select("doc_id")) == list(zip(all_ids))


def test_run_packs_the_clean_documents(spark, tmp_path):
    tokenizer = Tokenizer.load(queries.WORD_VOCABULARY)
    pieces = corpus_pipeline.run(spark, write_tables(tmp_path, TEXTS))
    expected_texts = CLEAN_TEXTS | {7: TEXTS[7]}
    expected = [
        (i, len(get_reference_token_ids(tokenizer, text)) + 1)
        for i, text in expected_texts.items()
    ]
    assert to_sorted_rows(pieces.groupBy("doc_id").sum("length")) == expected


def test_run_on_empty_input_returns_no_rows(spark, tmp_path):
    assert to_sorted_rows(corpus_pipeline.run(spark, write_tables(tmp_path, {}))) == []
