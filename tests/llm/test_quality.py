"""Tests that perplexities match a reference Kneser-Ney model and identify low-quality text."""

import math
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_reference_token_ids, generate_text
from tripleloom.llm import queries
from tripleloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    modified_discounts,
    train_ngram_model,
)
from tripleloom.llm.quality import compute_perplexities, with_keep_flag
from tripleloom.llm.tokens import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(queries.BYTE_VOCABULARY, by_word=True)


class ReferenceNgramModel:
    def __init__(self, texts: list[str], tokenizer: Tokenizer, order: int):
        self.tokenizer, self.order = tokenizer, order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[size] = (
                0,
                *modified_discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(token_counts.values())
            for context, token_counts in self.following.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(n, 3)]
                for n in token_counts.values()
            )
            for context, token_counts in self.following.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            *["start"] * (self.order - 1),
            *get_reference_token_ids(self.tokenizer, text),
            "end",
        ]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.tokenizer.size + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.following[context].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_modified_discounts_match_hand_computed_values():
    assert modified_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        modified_discounts(5, 0, 1, 1)
        == modified_discounts(9, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3])
def test_perplexities_match_reference_with_and_without_broadcast(
    strained, tokenizer, order
):
    alphabets = {"aa": "abcde", "zz": "wxyzé"}
    training_rows = [
        (i, lang, generate_text(i, 150, alphabet))
        for lang, alphabet in alphabets.items()
        for i in range(12)
    ]
    training_rows += [training_rows[0], (50, "aa", "")]
    invalid_rows = [(60, None, "abc"), (61, "qq", None)]
    model = train_ngram_model(
        create_df(strained, training_rows + invalid_rows, DOCUMENT_SCHEMA),
        tokenizer,
        order,
    )
    reference_models = {
        lang: ReferenceNgramModel(
            [text for _, doc_lang, text in training_rows if doc_lang == lang],
            tokenizer,
            order,
        )
        for lang in alphabets
    }
    context = reference_models["aa"].grams(training_rows[0][2])[5][:-1]
    all_tokens = [*range(tokenizer.size), "end"]
    assert sum(
        reference_models["aa"].probability((*context, t)) for t in all_tokens
    ) == pytest.approx(1)

    texts = [*EDGE_CASE_TEXTS, training_rows[0][2], generate_text(99, 100, "abcde")]
    pairs = ((lang, text) for text in texts for lang in ("aa", None, "zz", "qq"))
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    docs_df = create_df(
        strained,
        [(*row, 1, 2) for row in rows],
        f"{DOCUMENT_SCHEMA}, weight int, row int",
    )
    join_rows, broadcast_rows = (
        to_sorted_rows(compute_perplexities(docs_df, model, limit))
        for limit in (0, 500)
    )
    assert join_rows == broadcast_rows and len(join_rows) == len(rows)
    for (_, lang, text), (*_, n_tokens, perplexity) in zip(rows, join_rows):
        if lang in reference_models:
            assert n_tokens == len(get_reference_token_ids(tokenizer, text)) + 1
            assert perplexity == pytest.approx(
                reference_models[lang].perplexity(text), rel=1e-6
            )
        else:
            assert n_tokens is perplexity is None


def test_thresholds_are_exact_for_each_language_and_keep_ties(strained):
    rows = [(i, "aa", float(i)) for i in range(1, 101)] + [
        (i, "zz", 7.0) for i in (1, 2, 2, 3)
    ]
    rows += [(5, "zz", 8.0), (6, None, None)]
    schema = "doc_id long, lang string, perplexity double, keep string"
    flagged_df = with_keep_flag(
        create_df(strained, [(*row, "mine") for row in rows], schema), quantile=0.07
    )
    expected = [(*row, row[2] and 7.0, not row[2] or row[2] <= 7) for row in rows]
    assert_same_rows(flagged_df, expected)


def test_empty_tables(spark, tokenizer):
    empty_df = create_df(spark, [], DOCUMENT_SCHEMA)
    empty_model = train_ngram_model(empty_df, tokenizer, order=2)
    assert (
        to_sorted_rows(with_keep_flag(compute_perplexities(empty_df, empty_model)))
        == []
    )
    unscored_df = with_keep_flag(
        compute_perplexities(
            create_df(spark, [(1, "aa", "b")], DOCUMENT_SCHEMA), empty_model
        )
    )
    assert to_sorted_rows(unscored_df) == [(1, "aa", None, None, None, True)]


def test_filter_keeps_held_out_prose_and_drops_low_quality_text(
    spark, medium_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labels_df.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = labels_df.filter("doc_id % 3 = 0 OR quality = 0")
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path)).join(
        held_out_df, "doc_id"
    )
    keep_rates_df = (
        verdicts_df.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.5
