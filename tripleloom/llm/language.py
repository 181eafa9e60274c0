"""Compression-based language identification: pick the model that compresses a text best.

Each model is a byte context tree, as in prediction by partial matching (PPM) with escape method C.
A byte is encoded in the longest context it was observed in. Each longer context costs an escape
and excludes the bytes observed in it. Counts are frozen after training, so a byte's code length
depends only on the few preceding bytes and is computed once per distinct n-gram in a batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tripleloom.llm.arrays import Ragged, distinct, look_up_sorted
from tripleloom.llm.tasks import slice_batches, map_batches, with_arrow_columns
from tripleloom.sources.scratch import Staged

UNDETERMINED = "und"
_MAX_ORDER = 6
_BYTE_VALUES = 256
_SAMPLING_RANGE = 1 << 40
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class _ContextLevel(NamedTuple):
    """All contexts of one length, and the n-grams that extend them by one byte.

    Each row of `nodes` holds a context's count, its number of distinct next bytes, and the total
    count of those bytes after the context that is one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    nodes: np.ndarray


class ContextTree:
    """PPM statistics for one language. An n-gram is an integer with the byte to encode lowest."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_grams, inverse = np.unique(
                grams & _low_bytes_mask(length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            suffix_counts = level_counts
            if self._levels:
                parent = self._levels[-1]
                suffix_counts = look_up_sorted(
                    parent.grams, parent.counts, level_grams & _low_bytes_mask(length)
                )
            contexts, starts = np.unique(level_grams >> 8, return_index=True)
            nodes = np.add.reduceat(
                np.column_stack(
                    [level_counts, np.ones(len(level_grams)), suffix_counts]
                ),
                starts,
            )
            self._levels.append(
                _ContextLevel(level_grams, level_counts, contexts, nodes)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros((len(grams), 3))
        for length, level in reversed(list(enumerate(self._levels))):
            level_grams = grams[pending] & _low_bytes_mask(length + 1)
            nodes = look_up_sorted(level.contexts, level.nodes, level_grams >> 8)
            counts = look_up_sorted(level.grams, level.counts, level_grams)
            escapes = nodes[:, 1] - excluded[:, 1]
            total = nodes[:, 0] - excluded[:, 2] + escapes
            # Skipping a context costs no bits if it is unseen or all its next bytes are excluded.
            has_candidates = escapes > 0
            probability = (
                np.where(counts > 0, counts, escapes)[has_candidates]
                / total[has_candidates]
            )
            bits[pending[has_candidates]] -= np.log2(probability)
            pending = pending[counts == 0]
            excluded = nodes[counts == 0]
        bits[pending] += np.log2(_BYTE_VALUES - excluded[:, 1])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) per language (columns)."""
        grams = _byte_ngrams(texts, self.order)
        unique_grams, inverse = distinct(grams.values)
        byte_code_lengths = (
            tree.code_lengths(unique_grams).take(inverse)
            for tree in self.trees.values()
        )
        return np.column_stack(
            [Ragged(bits, grams.offsets).sums() for bits in byte_code_lengths]
        )

    def guess(self, texts: pa.Array, has_letter: pa.Array) -> dict[str, Any]:
        n_texts = len(texts)
        if not self.trees:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
            return {name: [value] * n_texts for name, value in defaults.items()}
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        predictions = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / np.maximum(Ragged.of_bytes(texts).lengths, 1)
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
            "bits_per_byte": pc.if_else(
                has_letter, bits_per_byte, pa.nulls(n_texts, pa.float64())
            ),
        }


def train_language_models(
    labelled: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
) -> LanguageModels:
    """Train on (lang, text) with contexts of up to `order` bytes, skipping null or empty values.

    `sample_bytes` is split equally across languages. Texts are deduplicated, then sampled whole in
    hash order until the language's budget is reached. This bounds the broadcast models to at most
    one n-gram per sampled byte: `sample_bytes` plus one text per language.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                grams, counts = np.unique(
                    _byte_ngrams(texts, order).values, return_counts=True
                )
                langs = pa.repeat(lang, len(grams))
                yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})

    counts = (
        map_batches(
            _sample(labelled, sample_bytes),
            count_ngrams,
            "lang string, gram long, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` from each row's full `text`, without a shuffle.

    `score` is the language's posterior under a uniform prior, and `bits_per_byte` measures model
    fit. Ties are broken by language name, ascending. The result is 'und' with score 0 if the text
    is null or has no letters, or if no language was trained. Rows are classified independently,
    including duplicates. Existing columns with these names are overwritten.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    return with_arrow_columns(
        docs,
        _PREDICTION_SCHEMA,
        lambda *args: broadcast_models.value.guess(*args),
        "text",
        has_letter,
    )


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents confidently identified as one of `languages` (default: any trained language).

    All columns are preserved. By default, texts that even the best model would expand are dropped.
    """
    wrapped_docs = docs.select("text", struct("*").alias("document"))
    return (
        identify_languages(wrapped_docs, models)
        .filter(
            col("lang_pred").isin(
                list(models.trees if languages is None else languages)
            )
        )
        .filter(
            (col("score") >= min_score) & (col("bits_per_byte") <= max_bits_per_byte)
        )
        .select("document.*")
    )


def _sample(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    texts = labelled.select("lang", "text").filter("lang <> '' AND text <> ''")
    sample_hash = pmod(xxhash64("text"), _SAMPLING_RANGE)
    lang_stats = texts.groupBy("lang").agg(
        (avg(octet_length("text")) * approx_count_distinct(sample_hash)).alias("bytes"),
        F.min(sample_hash).alias("first_draw"),
    )
    staged_stats = Staged(lang_stats, languages=F.count("*"))
    lang_budget = sample_bytes / max(staged_stats.measured["languages"], 1)
    # Prefilter to about twice the budget, so each language's window partition stays small.
    is_sampled = (sample_hash < 2 * lang_budget * _SAMPLING_RANGE / col("bytes")) | (
        sample_hash == col("first_draw")
    )
    lang_window = Window.partitionBy("lang").orderBy(sample_hash, "text")
    preceding_bytes = F.sum(octet_length("text")).over(lang_window) - octet_length(
        "text"
    )
    candidates = (
        texts.join(staged_stats.rows, "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    return (
        candidates.withColumn("before", preceding_bytes)
        .filter(col("before") < lang_budget)
        .drop("before")
    )


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte with the `order` preceding bytes, left-padding with 0xFF (unused in UTF-8)."""
    data = Ragged.of_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data.values, np.zeros(1, np.uint8)])
    grams = np.ndarray(len(data.values), ">i8", padded, strides=1) & _low_bytes_mask(
        order + 1
    )
    for position in range(order):
        indices = data.offsets[:-1][data.lengths > position] + position
        grams[indices] |= _low_bytes_mask(order + 1) - _low_bytes_mask(position + 1)
    return Ragged(grams, data.offsets)
