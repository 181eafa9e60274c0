"""Score document quality by perplexity under an n-gram model trained on trusted text.

A document's n-grams are joined to the model's shards by hash. The most frequent n-grams would
create hot keys and dominate that shuffle, so a bounded number of them are broadcast and looked
up map-side. A Bloom filter of the remaining n-grams drops most unseen n-grams before the join.
Neither optimization changes the results.
"""

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tripleloom.llm.arrays import Ragged
from tripleloom.llm.hashed import BloomFilter, HashedTable
from tripleloom.llm.kneser_ney import LOG_PROB_SCALE, NgramModel, with_shuffle_cleanup
from tripleloom.llm.tasks import with_arrow_columns
from tripleloom.operators.ordering import add_row_numbers
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage


def compute_perplexities(
    docs: DataFrame, model: NgramModel, max_broadcast_ngrams: int = 2_500_000
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity) for each full text, using its `lang` model.

    `n_tokens` includes the end token, which is the only token in a null or empty text. Both metrics
    are null if the language is null or has no model. Rows are scored independently, including
    duplicates, and other columns are ignored. At most `max_broadcast_ngrams` n-grams (16 bytes
    each) are broadcast.
    """
    spark = docs.sparkSession
    cleanup_session = with_shuffle_cleanup(spark)
    weights = model.weights.read(cleanup_session)
    min_count, n_rare = _find_count_threshold(weights, max_broadcast_ngrams)
    frequent_weights = weights.filter(col("seen") >= min_count).selectExpr(
        "gram", "int(weight)"
    )
    rare_weights = weights.filter(col("seen") < min_count).select("gram", "weight")
    broadcast_model = spark.sparkContext.broadcast(
        _BroadcastModel(
            model,
            frequent_weights.toArrow(),
            BloomFilter(rare_weights.select("gram"), n_rare),
        )
    )
    scanned = with_arrow_columns(
        docs.select("doc_id", "lang", "text"),
        "n_tokens long, weight long, rare array<long>",
        lambda *arrays: broadcast_model.value.scan(*arrays),
        "text",
        "lang",
    )
    staged_scan = Staged(
        scanned.drop("text").withColumn("row", monotonically_increasing_id())
    )
    partial_scores = staged_scan.read(cleanup_session)

    candidates = partial_scores.select("row", explode("rare").alias("gram"))
    rare_sums = (
        salted_join(candidates, rare_weights, "gram")
        .groupBy("row")
        .agg(F.sum("weight").alias("rest"))
    )
    perplexity = exp(
        -(col("weight") + zeroifnull("rest")) / LOG_PROB_SCALE / col("n_tokens")
    )
    scored = partial_scores.drop("rare").join(rare_sums, "row", "left")
    scored = Staged(
        scored.select("doc_id", "lang", "n_tokens", perplexity.alias("perplexity"))
    )
    staged_scan.discard()
    broadcast_model.unpersist()
    return scored.read(spark)


def with_keep_flag(scored: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-language `threshold` and a `keep` flag to the output of `compute_perplexities`.

    The threshold is an exact quantile: the lowest perplexity such that at least `quantile` of the
    language's documents score at or below it. Rows that do not exceed it are kept, including all
    ties. Rows with a null perplexity have no threshold and are kept, since there is no evidence of
    low quality. Empty input produces empty output.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    non_null_scores = scored.select("lang", "perplexity", "doc_id").filter(
        "perplexity IS NOT NULL"
    )
    ranked = add_row_numbers(non_null_scores, non_null_scores.columns, "rank").rows
    quantile_rank = ceil(count("*") * lit(quantile).cast("decimal(10, 9)"))
    cutoff_ranks = ranked.groupBy("lang").agg(
        (F.min("rank") + quantile_rank.cast("long") - 1).alias("rank")
    )
    thresholds = ranked.join(stage(cutoff_ranks), ["lang", "rank"]).selectExpr(
        "lang", "perplexity AS threshold"
    )
    unflagged = scored.drop("threshold", "keep")
    with_thresholds = salted_join(unflagged, stage(thresholds), "lang", "left")
    keep = expr("perplexity IS NULL OR perplexity <= threshold AS keep")
    return with_thresholds.select(*unflagged.columns, "threshold", keep)


def _find_count_threshold(weights: DataFrame, limit: int) -> tuple[int, int]:
    """Return the minimum count for broadcasting an n-gram and the number of n-grams below it.

    The threshold is a low count, greater than 1, that at most `limit` n-grams reach.
    """
    # Round counts down to their four most significant bits, giving at most 500 histogram buckets.
    dropped_bits = "greatest(length(bin(seen)) - 4, 0)"
    rounded = expr(f"shiftleft(shiftright(seen, {dropped_bits}), {dropped_bits})")
    histogram = sorted(weights.groupBy(rounded).count().collect())
    total = sum(bucket_size for _, bucket_size in histogram)
    n_rare = 0
    for min_count, bucket_size in histogram:
        if min_count > 1 and total - n_rare <= limit:
            return min_count, n_rare
        n_rare += bucket_size
    return np.iinfo(np.int64).max, total


class _BroadcastModel:
    """The part of an n-gram model that is broadcast to every executor.

    The suffixes of a frequent n-gram are also frequent, and their weights are pre-aggregated into
    its own. Lookups for a token can therefore stop at the first matching n-gram.
    """

    def __init__(self, model: NgramModel, frequent: pa.Table, rare: BloomFilter):
        self._keys = model.keys
        self._per_token = model.per_token
        self._rare = rare
        self._masks = [
            self._keys.suffix_mask(length) for length in range(self._keys.order, 0, -1)
        ]
        ngrams, weights = (column.to_numpy() for column in frequent.columns)
        is_lower_order = ngrams & self._keys.suffix_mask(self._keys.order - 1) == ngrams
        suffix_table = HashedTable(ngrams[is_lower_order], weights[is_lower_order])
        sums = weights.copy()
        for chunk, chunk_sums in zip(
            np.array_split(ngrams, 32), np.array_split(sums, 32)
        ):
            for suffixes in (chunk & mask for mask in self._masks[1:]):
                chunk_sums += suffix_table.find(suffixes)[1] * (suffixes != chunk)
        self._frequent = HashedTable(ngrams, sums)

    def scan(self, texts: pa.Array, langs: pa.Array) -> dict[str, Any]:
        """Sum the broadcast weights for each text and list the n-grams that still need a join."""
        lang_ids = self._keys.numbers_of(langs)
        has_model = lang_ids >= 0
        ngrams = self._keys.of_texts(texts.filter(has_model), lang_ids[has_model])
        weights = np.zeros_like(ngrams.values)
        pending = np.arange(len(ngrams.values))
        rare_positions, rare_ngrams = [], []
        for mask in self._masks:
            lookup_keys = ngrams.values[pending] & mask
            found, weights[pending] = self._frequent.find(lookup_keys)
            pending = pending[~found]
            lookup_keys = lookup_keys[~found]
            may_be_rare = self._rare.may_hold(lookup_keys)
            rare_positions.append(pending[may_be_rare])
            rare_ngrams.append(lookup_keys[may_be_rare])

        positions = np.concatenate(rare_positions)
        sort_indices = np.argsort(positions, kind="stable")
        offsets = np.searchsorted(positions[sort_indices], ngrams.offsets)
        candidates = Ragged(np.concatenate(rare_ngrams)[sort_indices], offsets)
        n_tokens = ngrams.lengths - 1
        base_weights = n_tokens * self._per_token[lang_ids[has_model]]
        partial_sums = Ragged(weights, ngrams.offsets).sums() + base_weights
        columns = {
            "n_tokens": n_tokens,
            "weight": partial_sums,
            "rare": candidates.as_lists(),
        }
        row_indices = pa.array(np.cumsum(has_model) - 1, mask=~has_model)
        return {name: pc.take(column, row_indices) for name, column in columns.items()}
