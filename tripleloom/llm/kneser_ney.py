"""Interpolated modified Kneser-Ney token n-gram models, one per language.

Every n-gram in the training texts is counted, and estimation uses only aggregations and joins, so
a model is a distributed table with no size limit.

Interpolation gives P(w | h) = (count - discount) / total + backoff(h) P(w | shorter h). The table
stores this in additive form. An n-gram's `weight` is the log ratio of its probability to its
backed-off probability, plus the log of its own backoff as a context. A text's log probability is
then the sum of the weights of its n-grams found in the table, plus a per-token constant. Each
n-gram is looked up independently of its suffixes, so the table can be hash-partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, log, rint, shiftright

from tripleloom.llm.arrays import Ragged
from tripleloom.llm.tasks import slice_batches, map_batches
from tripleloom.llm.tokens import Tokenizer
from tripleloom.operators.frames import union_all
from tripleloom.operators.skew import salted_joins
from tripleloom.session import clone_session
from tripleloom.sources.scratch import Staged

# Logs are stored as fixed-point multiples of 1 / LOG_PROB_SCALE, so sums are order-independent.
# 32 bits then cover +/-128, which is enough for any log probability here.
LOG_PROB_SCALE = 1 << 24
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NGRAM_BATCH_SIZE = 1 << 22
_MAX_LANGUAGES = 1 << 12


@dataclass(frozen=True)
class NgramKeyEncoder:
    """Packs a language and up to `order` tokens into an integer, last token in the lowest bits.

    Tokens are stored as id + 1, so shorter n-grams are distinguished by their leading zeros.
    """

    tokenizer: Tokenizer
    order: int
    languages: Sequence[str]

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or max(len(self.languages), 1) << self.language_shift > 1 << 63
        ):
            raise ValueError(
                "a language and an n-gram of this order do not fit into 63 bits"
            )

    @property
    def token_bits(self) -> int:
        return (self.tokenizer.size + 2).bit_length()

    @property
    def language_shift(self) -> int:
        return self.order * self.token_bits

    def suffix_mask(self, n_tokens: int) -> int:
        """Return a bitmask that selects the language and the last `n_tokens` tokens."""
        return (-1 << self.language_shift) | ((1 << n_tokens * self.token_bits) - 1)

    def language(self, gram: Column | str) -> Column:
        return shiftright(gram, self.language_shift).cast("int")

    def context(self, gram: Column) -> Column:
        tokens = shiftright(gram.bitwiseAND(~self.suffix_mask(0)), self.token_bits)
        return gram.bitwiseAND(self.suffix_mask(0)).bitwiseOR(tokens)

    def numbers_of(self, langs: pa.Array) -> np.ndarray:
        """Return the id of each language, or -1 if it is unknown."""
        return (
            pc.index_in(langs, pa.array(self.languages, langs.type))
            .fill_null(-1)
            .to_numpy()
        )

    def of_texts(self, texts: pa.Array, lang_ids: np.ndarray) -> Ragged:
        """Return each text's n-gram keys: one of only start (BOS) markers, then one ending at each
        token and at the end (EOS) marker."""
        eos = self.tokenizer.size + 1
        bos = self.tokenizer.size + 2
        ids = self.tokenizer.encode(texts)
        tokens = Ragged(ids.values.astype(np.int64) + 1, ids.offsets)
        tokens = tokens.with_last(eos).with_first(bos)
        grams = np.repeat(
            lang_ids.astype(np.int64) << self.language_shift, tokens.lengths
        )
        lagged_tokens = tokens.values
        for lag in range(self.order):
            grams |= lagged_tokens << lag * self.token_bits
            lagged_tokens = np.roll(lagged_tokens, 1)
            lagged_tokens[tokens.offsets[:-1]] = bos
        return Ragged(grams, tokens.offsets)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: (gram, weight, seen) `weights` and each language's `per_token` constant."""

    keys: NgramKeyEncoder
    weights: Staged
    per_token: np.ndarray


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a session that deletes a job's shuffle files as soon as its result is staged."""
    return clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def train_ngram_model(
    corpus: DataFrame, tokenizer: Tokenizer, order: int = 3
) -> NgramModel:
    """Train on the full text of all (lang, text) rows without nulls, including duplicates."""
    texts = corpus.select("lang", "text").dropna()
    lang_rows = texts.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    encoder = NgramKeyEncoder(tokenizer, order, sorted(lang for (lang,) in lang_rows))

    partial_counts = Staged(
        _partial_counts(texts, encoder),
        read_in=with_shuffle_cleanup(corpus.sparkSession),
    )
    raw_counts = partial_counts.rows.groupBy("gram").agg(F.sum("seen").alias("seen"))
    counts = {order: Staged(raw_counts.withColumn("count", col("seen")))}
    partial_counts.discard()
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct tokens preceding an n-gram.
        suffix = col("gram").bitwiseAND(encoder.suffix_mask(n)).alias("gram")
        by_suffix = counts[n + 1].rows.groupBy(suffix)
        aggregates = F.sum("seen").alias("seen"), F.count("*").alias("count")
        counts[n] = Staged(by_suffix.agg(*aggregates))

    contexts, estimates = {}, {}
    for n in range(1, order + 1):
        lower_estimates = estimates[n - 1].rows if n > 1 else None
        order_counts = counts[n]
        contexts[n - 1], estimates[n] = _estimate_order(
            order_counts.rows, lower_estimates, encoder, n
        )
        order_counts.discard()

    uniform_weight = _fixed_point_log(col("backoff") / (tokenizer.size + 1))
    per_token = sorted(
        contexts[0].rows.select(encoder.language("context"), uniform_weight).collect()
    )
    weights = Staged(_add_backoff_weights(estimates, contexts, order))
    for staged in (*estimates.values(), *contexts.values()):
        staged.discard()
    return NgramModel(
        encoder, weights, np.array([weight for _, weight in per_token], np.int64)
    )


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    count_of_counts = (n1, n2, n3, n4)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = tuple(
        n - (n + 1) * ratio * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _partial_counts(texts: DataFrame, encoder: NgramKeyEncoder) -> DataFrame:
    """Return highest-order (gram, seen) counts, pre-aggregated within each task."""

    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(buffer)
        buffer.clear()
        grams.sort()
        run_ends = np.flatnonzero(np.append(grams[1:] != grams[:-1], True))
        return pa.record_batch(
            {"gram": grams[run_ends], "seen": np.diff(run_ends, prepend=-1)}
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in slice_batches(batches):
            grams = encoder.of_texts(batch["text"], encoder.numbers_of(batch["lang"]))
            buffer.append(np.delete(grams.values, grams.offsets[:-1]))
            if sum(map(len, buffer)) >= _NGRAM_BATCH_SIZE:
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    return map_batches(texts, count_ngrams, "gram long, seen long")


def _estimate_order(
    counts: DataFrame,
    lower_estimates: DataFrame | None,
    encoder: NgramKeyEncoder,
    order: int,
) -> tuple[Staged, Staged]:
    """Compute (context, total, backoff, seen) and (gram, probability, weight, seen) for `order`."""
    gram, count = col("gram"), col("count")
    count_exprs = (count_if(count == n) for n in (1, 2, 3, 4))
    count_of_counts = counts.groupBy(encoder.language(gram)).agg(*count_exprs)
    discount_table = [
        d
        for _, *row in sorted(count_of_counts.collect())
        for d in modified_discounts(*row)
    ]
    discounts = lit(np.array(discount_table or FALLBACK_DISCOUNTS))

    def get_discount(key: str, gram_count: Column) -> Column:
        return discounts[
            encoder.language(key) * 3 + least(gram_count, lit(3)).cast("int") - 1
        ]

    counts = counts.withColumn("context", encoder.context(gram))
    discounted_mass = sum(
        get_discount("context", lit(n)) * count_if(least(count, lit(3)) == n)
        for n in (1, 2, 3)
    )
    contexts = Staged(
        counts.groupBy("context").agg(
            F.sum(count).alias("total"),
            (discounted_mass / F.sum(count)).alias("backoff"),
            F.sum("seen").alias("seen"),
        )
    )
    lookups = {"context": contexts.rows.drop("seen")}
    if lower_estimates is None:
        counts = counts.withColumn("lower", lit(1 / (encoder.tokenizer.size + 1)))
    else:
        counts = counts.withColumn(
            "suffix", gram.bitwiseAND(encoder.suffix_mask(order - 1))
        )
        lookups["suffix"] = lower_estimates.selectExpr(
            "gram AS suffix", "probability AS lower"
        )
    backoff_probability = col("backoff") * col("lower")
    probability = (count - get_discount("gram", count)) / col(
        "total"
    ) + backoff_probability
    estimates = salted_joins(counts, lookups).select(
        gram,
        probability.alias("probability"),
        _fixed_point_log(probability / backoff_probability).alias("weight"),
        "seen",
    )
    return contexts, Staged(
        estimates.drop("probability") if order == encoder.order else estimates
    )


def _add_backoff_weights(
    estimates: dict[int, Staged], contexts: dict[int, Staged], order: int
) -> DataFrame:
    """Add each n-gram's log backoff to its weight. Highest-order n-grams are never contexts."""
    weights = estimates[order].rows
    for n in range(1, order):
        backoffs = contexts[n].rows.select(
            col("context").alias("gram"),
            _fixed_point_log(col("backoff")).alias("weight"),
            "seen",
        )
        by_gram = union_all([estimates[n].rows, backoffs]).groupBy("gram")
        weights = weights.unionByName(
            by_gram.agg(F.sum("weight").alias("weight"), F.max("seen").alias("seen"))
        )
    return weights


def _fixed_point_log(factor: Column) -> Column:
    return rint(log(factor) * LOG_PROB_SCALE).cast("long")
