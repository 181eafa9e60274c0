"""Tests that automaton-based contamination detection matches a brute-force n-gram search."""

import random
import re
import string

import pytest

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tripleloom.llm.decontamination import drop_contaminated, find_contamination
from tripleloom.sources.scratch import stage

BENCHMARK_SCHEMA = "item_id long, text string"
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def find_contamination_brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return hit_positions, sorted(matched_ids)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"automaton_bytes": 120}, {"automaton_bytes": 120, "screen_windows": 10}],
    ids=["one automaton", "several automata", "several screens"],
)
def test_hits_and_spans_match_brute_force(strained, sizes):
    rng = random.Random(0)
    tokens = ["a", "B", "ab", "é", "É", "🙂", "7"]
    separators = [" ", ", ", "\n", "_", "-- "]

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(n_words)
        )[:-1]

    items = [(i, generate_random_text(rng.randint(2, 6))) for i in range(12)]
    items += [(3, "ONE"), (20, None), (21, "..."), (None, "straße"), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randint(0, 40)) for _ in range(300)),
    ]
    docs = documents(strained, texts)
    benchmark = create_df(strained, items, BENCHMARK_SCHEMA)
    results = find_contamination(docs, benchmark, 3, **sizes).collect()
    assert (
        len(results) == len(texts) and sum(len(row.spans) > 1 for row in results) > 50
    )
    for row in results:
        words, (hit_positions, item_ids) = tokenize_words(
            row.text
        ), find_contamination_brute_force(row.text, items, 3)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert {
            s.first_word + i for s in row.spans for i in range(s.n_words)
        } == hit_positions
        for start, end, first_word, n_words in row.spans:
            assert (
                tokenize_words(row.text[start:end])
                == words[first_word : first_word + n_words]
            )
            assert tokenize_words(row.text[start]) and tokenize_words(row.text[end - 1])


def test_matches_question_and_answer_fields_and_preserves_columns(spark):
    question = generate_text(0, 12)
    schema = "item_id long, question string, answer string"
    benchmark = create_df(spark, [(1, question, "forty two")], schema)
    rows = [
        (1, f"So: {question.upper()}!"),
        (2, "forty"),
        (3, "two"),
        (3, "two"),
        (4, "Forty-two"),
    ]
    colliding_schema = f"{DOCUMENT_SCHEMA}, spans string, n_hit int"
    docs = create_df(spark, [(*row, "mine", 9) for row in rows], colliding_schema)
    clean_df = drop_contaminated(
        docs.coalesce(1), benchmark, fields=["question", "answer"]
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, [(*row, "mine", 9) for row in rows[1:4]])
    result_df = find_contamination(docs, benchmark, fields=["answer"])
    assert to_sorted_rows(result_df.filter("n_hit > 0").select("doc_id", "n_hit")) == [
        (4, 2)
    ]


def test_sharded_benchmark_scans_corpus_only_twice(spark):
    items = [(i, generate_text(i, 30)) for i in range(8)]
    texts = [
        *(f"Quoted: {text}." for _, text in items),
        *(generate_text(100 + i, 50) for i in range(40)),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = stage(documents(spark, texts)).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    result_df = find_contamination(
        docs, create_df(spark, items, BENCHMARK_SCHEMA), automaton_bytes=350
    )
    hits = result_df.filter("n_hit > 0").select("doc_id", "n_hit", "item_ids")
    assert_same_rows(hits, [(i, 30, (str(i),)) for i in range(8)])
    assert rows_read.value == 2 * len(texts)


def test_sharded_benchmark_without_words_or_hits(spark):
    docs = documents(spark, ["a b", None])
    for items in ([(1, "..."), (2, "!!!"), (3, None)], [(1, "c"), (2, "d")]):
        result_df = find_contamination(
            docs, create_df(spark, items, BENCHMARK_SCHEMA), automaton_bytes=3
        )
        assert_same_rows(result_df.select("n_words", "n_hit"), [(2, 0), (0, 0)])


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert to_sorted_rows(result_df.select("n_words", "n_hit", "item_ids")) == [
        (2, 0, ())
    ]
    assert (
        to_sorted_rows(
            find_contamination(
                documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
