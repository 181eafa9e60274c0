"""Tests that code lengths match a reference PPM implementation and distinguish languages."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tripleloom.llm import queries
from tripleloom.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_models,
)

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages.
TRAINING_ROWS = [
    *(("aa", generate_text(i, 80, "abcde")) for i in range(10)),
    *(("zz", generate_text(i, 80, "wxyzé")) for i in range(10)),
]


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(sample: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + sample.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in next_byte_counts[context[start:]].items()
                if b not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*ngram)) for ngram in extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(strained, order):
    ignored_rows = [(None, "abc"), ("aa", None), ("qq", ""), TRAINING_ROWS[0]]
    models = train_language_models(
        create_df(strained, TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA), order
    )
    assert list(models.trees) == ["aa", "zz"]
    texts = [*EDGE_CASE_TEXTS[:-1], TRAINING_ROWS[3][1], generate_text(77, 50, "abcdz")]
    for lang, bits in zip(models.trees, models.code_lengths(pa.array(texts)).T):
        training_texts = [text for label, text in TRAINING_ROWS if label == lang]
        assert bits == pytest.approx(
            [
                compute_reference_bits(training_texts, text or "", order)
                for text in texts
            ]
        )
        ngrams = (int.from_bytes(b"de abc") << 8) + np.arange(256)
        assert np.exp2(-models.trees[lang].code_lengths(ngrams)).sum() == pytest.approx(
            1
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, strained):
    rows = [("aa", generate_text(i, 20)) for i in range(500)] + [("zz", "x" * 9000)]
    session_models = [
        train_language_models(create_df(s, rows, LABELLED_SCHEMA), 2, 4000)
        for s in (spark, strained)
    ]
    assert 2000 <= session_models[0].trees["aa"]._levels[0].counts.sum() < 2200
    first, second = (
        models.code_lengths(pa.array([generate_text(999, 50)]))
        for models in session_models
    )
    assert first.shape == (1, 2) and (first == second).all()


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    tied_training_rows = [
        *TRAINING_ROWS,
        *(("ab", text) for lang, text in TRAINING_ROWS if lang == "aa"),
    ]
    models = train_language_models(
        create_df(spark, tied_training_rows, LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "cab bed",
        generate_text(0, 40_000, "wxyz"),
        "日本語",
    ]
    rows = list(enumerate(texts, 1))
    docs = create_df(
        spark, [(*row, "mine") for row in rows], f"{DOCUMENT_SCHEMA}, score string"
    )
    predictions = identify_languages(docs.filter("doc_id < 6"), models)
    assert_same_rows(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 3)"),
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (4, "aa", 0.5),
            (5, "zz", 1.0),
        ],
    )
    assert_same_rows(filter_by_language(docs, models), [(*rows[4], "mine")])
    assert to_sorted_rows(
        filter_by_language(docs, models, ["aa"], min_score=0).select("doc_id")
    ) == [(4,)]


def test_empty_tables(spark):
    empty_models = train_language_models(create_df(spark, [], LABELLED_SCHEMA))
    predictions = identify_languages(documents(spark, ["text"]), empty_models)
    assert to_sorted_rows(predictions) == [(0, "text", "und", 0.0, None)]
    assert to_sorted_rows(filter_by_language(documents(spark, []), empty_models)) == []


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = queries.predicted_languages(spark, medium_dir)
    held_out_df = predictions.filter("held_out").join(labels, "doc_id")
    n_total, n_correct = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert n_total > 200 and n_correct / n_total > 0.98
