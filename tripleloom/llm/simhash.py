"""Near-duplicate detection using SimHash fingerprints and the pigeonhole principle.

If two fingerprints differ in at most k bits and are split into k + r blocks, at least r blocks
match. Fingerprints are therefore bucketed on every combination of r blocks and compared only
within a bucket. This finds every matching pair. Three optimizations reduce the cost:

* Exact duplicates share a fingerprint, and each distinct fingerprint is processed once.
* Oversized buckets are split again, using blocks of the bits that still vary among their members.
* Each task emits only a spanning forest of the edges it has verified.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, expr

from tripleloom.algorithms.adjacency import reverse_edges
from tripleloom.algorithms.components import connected_components
from tripleloom.llm.arrays import Ragged, slices
from tripleloom.llm.tasks import map_batches, with_arrow_columns
from tripleloom.operators.frames import union_all
from tripleloom.operators.screening import KeySet
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage

_SEED = 42
_BITS = 64
_MAX_HASH_TABLES = 128
_SHINGLE_BATCH_SIZE = 1 << 16
_MEMBER_BATCH_SIZE = 1 << 17
_MAX_CHILDREN = 16
_BUCKET_COLUMNS = ["mask", "key"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the connected component. `bucket_size` bounds the
    comparisons per task and does not affect the result.

    Null texts and texts without words get fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. A null id is assigned to its group but never chosen as its representative.
    Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError("shingles need a word, and the distance must be from 0 to 63")
    fingerprints = Staged(
        compute_fingerprints(docs, shingle_words), documents=F.count("*")
    )
    distinct = stage(
        fingerprints.rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    masks = block_masks(fingerprints.measured["documents"], max_distance, bucket_size)
    edges = stage(
        find_spanning_edges(
            distinct.select("fingerprint"), masks, max_distance, bucket_size
        )
    )

    components = connected_components(edges.unionByName(reverse_edges(edges)))
    component_lookup = components.selectExpr("id AS fingerprint", "component")
    groups = stage(
        distinct.join(component_lookup, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_ids = groups.groupBy("component").agg(
        F.min("first_doc").alias("component_id")
    )
    labeled = salted_join(groups, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints.rows, labeled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are kept or dropped together: they are kept if that id represents any
    group. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    flags = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS stays")
    )
    return KeySet(flags.filter("NOT stays"), "doc_id").rows_outside(
        docs.filter("doc_id IS NOT NULL")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, fingerprint), with the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        rows = Ragged.of_bytes(texts).rows()
        return {
            "fingerprint": [_fingerprint(row.tobytes(), shingle_words) for row in rows]
        }

    texts = docs.select("doc_id", "text")
    return with_arrow_columns(
        texts, "fingerprint long", fingerprint_batch, "text"
    ).drop("text")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + k : start + k + _SHINGLE_BATCH_SIZE]
            for k in range(shingle_size)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def block_masks(count: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks.

    Larger inputs use more and longer keys to limit chance collisions.
    """
    n_matching = 1
    while (
        count / 2 ** (_BITS * n_matching / (max_distance + n_matching))
        > bucket_size / 8
        and comb(max_distance + n_matching + 1, n_matching + 1) <= _MAX_HASH_TABLES
        and max_distance + n_matching < _BITS
    ):
        n_matching += 1
    n_blocks = max_distance + n_matching
    bits = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(bits, n_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    masks: list[int],
    max_distance: int,
    bucket_size: int,
) -> DataFrame:
    """Return (src, dst) edges that span each component of near-duplicate `fingerprint`s."""
    exploded_masks = expr(f"explode(array({', '.join(f'{mask}L' for mask in masks)}))")
    entries = distinct_fingerprints.withColumn("mask", exploded_masks)
    small_buckets = []
    while True:
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        bucket_stats = entries.groupBy(_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        is_oversized = f"size > {bucket_size} AND bit_count(varying) > {max_distance}"
        oversized = Staged(
            bucket_stats.filter(is_oversized).drop("size"), buckets=F.count("*")
        )
        if not oversized.measured["buckets"]:
            break
        joined = stage(salted_join(entries, oversized.rows, _BUCKET_COLUMNS, "left"))
        small_buckets.append(joined.filter("varying IS NULL"))
        finer_mask = explode(_finer_masks(max_distance)).alias("mask")
        entries = stage(
            joined.filter("varying IS NOT NULL")
            .select("fingerprint", finer_mask)
            .distinct()
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in (batch["members"] for batch in batches):
            for chunk in slices(members.value_lengths().to_numpy(), _MEMBER_BATCH_SIZE):
                yield _build_spanning_forest(
                    Ragged.of_lists(members[chunk]), max_distance
                )

    buckets = (
        union_all([*small_buckets, entries])
        .groupBy(_BUCKET_COLUMNS)
        .agg(collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return map_batches(
        buckets.select("members"), verify_candidates, "src long, dst long"
    )


def _finer_masks(max_distance: int) -> Column:
    """Split the `varying` bits round-robin into `max_distance` + 1 blocks, with one mask each."""
    n_blocks = max_distance + 1
    varying_bits = f"filter(sequence(0, {_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, place) -> place % {n_blocks} = block)"
    block_mask = (
        f"aggregate({block_bits}, ~varying, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {max_distance}), block -> {block_mask})")


def _build_spanning_forest(buckets: Ragged, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and build one tree per connected component.

    Fan-out is capped at `_MAX_CHILDREN` because the center of a star would become a hot key.
    """
    fingerprints, vertex_ids = np.unique(buckets.values, return_inverse=True)
    roots = np.arange(len(fingerprints))
    bits = buckets.values.view(np.uint64)
    bucket_ends = np.repeat(buckets.offsets[1:], buckets.lengths)
    members, step = np.arange(len(bits)), 1
    while len(members := members[members + step < bucket_ends[members]]):
        matched = members[
            np.bitwise_count(bits[members] ^ bits[members + step]) <= max_distance
        ]
        roots = _union_roots(roots, vertex_ids[matched], vertex_ids[matched + step])
        step += 1
    order = np.argsort(roots, kind="stable")
    group_starts = np.searchsorted(roots[order], roots[order])
    children = np.flatnonzero(group_starts != np.arange(len(order)))
    parents = (
        group_starts[children]
        + (children - group_starts[children] - 1) // _MAX_CHILDREN
    )
    return pa.record_batch(
        {"src": fingerprints[order[children]], "dst": fingerprints[order[parents]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the (`left`, `right`) pairs and return each vertex's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
