"""Tests that SimHash blocking finds the same near-duplicate groups as an all-pairs comparison."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tripleloom.llm import simhash

_UINT64_MASK = (1 << 64) - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def compute_reference_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}


def is_within_hamming_distance(a: int, b: int, max_distance: int = 4) -> bool:
    return ((a ^ b) & _UINT64_MASK).bit_count() <= max_distance


def test_groups_match_brute_force_on_transitive_duplicates_and_edge_cases(strained):
    words = generate_text(0, 400).split()
    revisions = []
    for i in range(120):
        words[3 * i] = "changed"
        revisions.append(" ".join(words))
    random.Random(0).shuffle(revisions)
    texts = [
        *revisions,
        *EDGE_CASE_TEXTS,
        generate_text(2, 70_000),
        *["a  COPY of it all"] * 60,
        "A copy of it all",
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    )
    group_ids = compute_reference_components(range(len(texts)), edges)
    assert any(
        not is_within_hamming_distance(fingerprints[i], fingerprints[group_ids[i]])
        for i in group_ids
    )
    expected = [(i, fingerprints[i], group_ids[i]) for i in group_ids]
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(strained, texts)), expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size", "count"), [(4, 2048, 0), (4, 99, 10**9), (2, 12, 0)]
)
def test_oversized_buckets_and_longer_keys_preserve_components(
    strained, distance, bucket_size, count
):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 6 * distance + 6) + [63]
    flip_masks = (
        sum(1 << bit for bit in set(rng.sample(variable_bits, distance + 2)))
        for _ in range(400)
    )
    fingerprints = {
        to_signed_int64(base_fingerprint ^ flip_mask) for flip_mask in flip_masks
    }
    fingerprints_df = create_df(strained, zip(fingerprints), "fingerprint long")
    masks = simhash.block_masks(count, distance, bucket_size)
    edges = to_sorted_rows(
        simhash.find_spanning_edges(fingerprints_df, masks, distance, bucket_size)
    )
    all_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    )
    expected = compute_reference_components(fingerprints, all_edges)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert compute_reference_components(fingerprints, edges) == expected


def test_larger_corpora_use_longer_blocking_keys():
    assert [len(simhash.block_masks(10**n, 4, 2048)) for n in (5, 8, 10, 12)] == [
        5,
        15,
        35,
        70,
    ]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (4, "a b"),
        (2, "A  b"),
        (None, "a b"),
        (7, None),
        (8, " "),
        (9, "c"),
        (9, "c"),
    ]
    docs_df = create_df(
        spark,
        [(*row, "mine") for row in rows],
        f"{DOCUMENT_SCHEMA}, fingerprint string",
    )
    expected = [
        (2, "A  b", "mine"),
        (7, None, "mine"),
        (9, "c", "mine"),
        (9, "c", "mine"),
    ]
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        to_sorted_rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
    )
