"""Tests that sequence packing places every token exactly once, with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import create_df, to_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
)
from tripleloom.llm import queries
from tripleloom.llm.packing import assemble_sequences, pack_documents
from tripleloom.llm.packing_plan import fit_repeats, full_combinations, plan_layouts
from tripleloom.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(queries.WORD_VOCABULARY, by_word=True)


def get_sequence_lengths(pieces: list[dict], window: int) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths: Counter = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    demand = np.random.default_rng(seed).integers(0, 1000, 33).astype(float)
    combinations = np.array(list(full_combinations(32, 3, 32)))
    assert len(combinations) == 102 and (combinations.sum(axis=1) == 32).all()
    repeats = fit_repeats(combinations, demand)
    token_usage = np.array(
        [np.bincount(row, minlength=33) for row in combinations]
    ) * np.arange(33)
    neg_gradient = token_usage @ (demand * np.arange(33) - repeats @ token_usage)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and abs(neg_gradient[repeats > 0]).max() < 0.01
    )


def test_least_squares_finds_the_perfect_packing_that_best_fit_misses():
    # Best-fit packing alone pairs the length-4 pieces and needs 350 sequences.
    assert plan_layouts({4: 300, 3: 600}, window=10) == [(((4, 1), (3, 2)), 300)]


@pytest.mark.parametrize(
    ("window", "median"), [(1, 1), (7, 3), (1000, 200), (2048, 9), (2048, 500)]
)
def test_plan_packs_every_piece_once_with_little_padding(window, median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.8, 50_000).astype(int)
    )
    histogram = Counter((lengths % window + 1).tolist())
    layouts = plan_layouts(histogram, window)
    packed_counts: Counter = Counter()
    for layout in layouts:
        assert 0 < layout.tokens <= window
        for length, count in layout.runs:
            packed_counts[length] += count * layout.repeat
    assert packed_counts == histogram
    n_tokens = sum(length * count for length, count in histogram.items())
    assert n_tokens / (window * sum(layout.repeat for layout in layouts)) > 0.99


def test_packing_preserves_all_tokens_of_edge_case_documents(strained, tokenizer):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *["one length"] * 150]
    texts += [generate_text(i, rng.randint(1, 60)) for i in range(99)]
    rows = [*enumerate(texts), (3, "One"), (None, "no id")]
    docs = create_df(
        strained,
        [(*row, 1, 2) for row in rows],
        f"{DOCUMENT_SCHEMA}, length int, piece int",
    )
    packed_df = pack_documents(docs, tokenizer, end_id=1, window=100)
    pieces = packed_df.toArrow().to_pylist()
    assert (
        sum(get_sequence_lengths(pieces, 100)) / len(get_sequence_lengths(pieces, 100))
        > 99
    )

    sequence_rows = assemble_sequences(
        packed_df, tokenizer, pad_id=9, window=100
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2").tolist() for row in sequence_rows
    }
    actual = Counter(
        (
            piece["doc_id"],
            piece["start"] + i,
            sequences[piece["sequence_id"]][piece["offset"] + i],
        )
        for piece in pieces
        for i in range(piece["length"])
    )
    expected_ids = [
        (doc_id, [*get_reference_token_ids(tokenizer, text), 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, token_ids in expected_ids
        for token in enumerate(token_ids)
    )


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, tokenizer, words, padding):
    pieces = pack_documents(
        documents(spark, ["a " * words]), tokenizer, end_id=1, window=16
    )
    (sequence,) = assemble_sequences(pieces, tokenizer, pad_id=300, window=16).collect()
    expected = [*get_reference_token_ids(tokenizer, "a " * words), 1, *[300] * padding]
    assert np.frombuffer(sequence.ids, "<u2").tolist() == expected


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        to_sorted_rows(pack_documents(documents(spark, []), tokenizer, end_id=1)) == []
    )


def test_report_has_correct_checksum_for_every_piece(spark, tokenizer, small_dir):
    docs = to_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    ids_by_doc = {
        doc_id: np.array([*get_reference_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in docs
    }
    pieces = (
        queries.packed_pieces(spark, small_dir).toArrow().sort_by("start").to_pylist()
    )
    doc_offsets = defaultdict(int)
    for piece in pieces:
        token_ids, start = ids_by_doc[piece["doc_id"]], doc_offsets[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(pieces, 2048)) > 0.97 * 2048
