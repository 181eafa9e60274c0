"""Test that models outperform the baseline on held-out facts, without data leakage."""

import json
import random
from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.releases import (
    Release,
    make_category_triple,
    label,
    make_link_triple,
    make_type_triple,
    uri,
)
from tripleloom import Vocabulary, load_graph
from tripleloom.learning import completion, queries, vectors
from tripleloom.learning.suggestions import suggest
from tripleloom.session import clone_session
from tripleloom.sources.scratch import stage

TOPICS = ("Person", "Place", "Event")


def held_out(*uris: str, digits: str = "01") -> bool:
    return md5(" ".join(uris).encode()).hexdigest()[0] in digits


def build_planted_topics_release() -> Release:
    """Build three topics, each with its own class, categories and links. P0 has the wrong class."""
    rng = random.Random(10)
    release = Release(dump_labels=[label("Alone", "Alone"), "", label("P1", "100%")])
    for i in range(150):
        name, topic = f"P{i}", i % 3
        release.lines["dump_labels"].append(label(name, name))
        release.lines["dump_types"].append(
            make_type_triple(name, TOPICS[topic] if i else "Place")
        )
        release.lines["dump_categories"] += [
            make_category_triple(name, f"T{topic}_{rng.randrange(4)}") for _ in range(3)
        ]
        release.lines["dump_links"] += [
            make_link_triple(name, f"P{rng.randrange(topic, 150, 3)}") for _ in range(6)
        ]
    return release


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    return build_planted_topics_release().write_tables(
        tmp_path_factory.mktemp("planted")
    )


@pytest.mark.parametrize(
    "model", [completion.missing_links, completion.missing_categories]
)
def test_low_confidence_rules_for_frequent_traits_are_used(spark, tmp_path, model):
    """Use five groups of 4,000 pages, each with ten popular items found on 1.5% of its pages."""
    rng, num_pages = random.Random(15), 20_000
    release = Release(dump_labels=[label(f"P{i}", "Title") for i in range(num_pages)])
    links = release.lines["dump_links"]
    memberships = release.lines["dump_categories"]
    for i in range(num_pages):
        popular_items = [item for item in range(i % 5, 50, 5) if rng.random() < 0.015]
        items = [rng.randrange(i % 5, num_pages, 5), *popular_items]
        if model is completion.missing_links:
            memberships.append(make_category_triple(f"P{i}", f"Group{i % 5}"))
            links += [make_link_triple(f"P{i}", f"P{item}") for item in items]
        else:
            links.append(make_link_triple(f"P{i}", f"P{i % 5}"))
            memberships += [make_category_triple(f"P{i}", f"C{item}") for item in items]
    suggestions_df, evaluation = model(
        load_graph(spark, release.write_tables(tmp_path))
    )
    assert evaluation.model_hits >= 3 * evaluation.baseline_hits > 0
    assert suggestions_df.filter("position = 1").count() == num_pages


def test_suggestions_match_brute_force_top_k(strained):
    rng = random.Random(16)
    known, traits = (
        {
            (page, rng.randrange(25))
            for page in range(40)
            for _ in range(30 if page < 3 else 3)
        }
        for _ in range(2)
    )
    pages_by_trait = group_by_key((trait, page) for page, trait in traits)
    scores = {}
    for page, trait in traits:
        support = Counter(
            item for other_page, item in known if other_page in pages_by_trait[trait]
        )
        for item in (
            item for item in support if support[item] > 1 and (page, item) not in known
        ):
            score = (support[item] - 1) / (len(pages_by_trait[trait]) + 1)
            scores[page, item] = max(score, scores.get((page, item), 0))
    candidates = group_by_key(
        (page, (-score, item)) for (page, item), score in scores.items()
    )
    expected = [
        (page, position, item, -neg_score)
        for page in candidates
        for position, (neg_score, item) in enumerate(sorted(candidates[page])[:3], 1)
    ]
    known, traits = (
        create_df(strained, rows, "page BIGINT, item BIGINT")
        for rows in (known, traits)
    )
    suggestions_df = suggest(known, [traits], 3)
    assert_same_rows(
        suggestions_df.select("page", "position", "item", "score"), expected
    )


def test_suggest_scales_linearly_when_two_pages_share_billions_of_rules(spark):
    shared_items_df = spark.range(100_000).selectExpr(
        "id % 2 AS page", "id div 2 AS item"
    )
    new_page_df = create_df(spark, [(2, 0)], "page BIGINT, item BIGINT")
    df = stage(shared_items_df.union(new_page_df))
    assert_same_rows(suggest(df, [df], 2), [(2, 1, 0.25, 1), (2, 2, 0.25, 2)])


def test_topics_are_independent_of_partitioning(spark, medium_dir):
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    rows = to_sorted_rows(queries.cluster_pages(spark, medium_dir))
    assert len({topic for _, topic, *_ in rows} - {None}) == 24
    assert_same_rows(queries.cluster_pages(other_session, medium_dir), rows)


@pytest.mark.parametrize(
    ("query", "dump", "is_hidden"),
    [
        (
            queries.predict_page_class,
            "dump_types",
            lambda page, _: held_out(page, digits="012"),
        ),
        (queries.predict_missing_links, "dump_links", held_out),
        (queries.suggest_categories, "dump_categories", held_out),
    ],
)
def test_results_are_independent_of_held_out_facts_and_session(
    spark, strained, tmp_path, query, dump, is_hidden
):
    release = build_planted_topics_release()
    # Holding out a category's only membership removes the category and shifts the other ids.
    release.lines["dump_categories"] += [
        make_category_triple(f"P{i}", f"Rare{i}") for i in range(40)
    ]
    full_data_dir = release.write_tables(tmp_path / "all")
    endpoints = {
        line: [term.strip("<>") for term in line.split()[:3:2]]
        for line in release.lines[dump]
    }
    release.lines[dump] = [
        line for line in endpoints if not is_hidden(*endpoints[line])
    ]
    assert len(release.lines[dump]) < len(endpoints)
    assert_same_rows(
        query(strained, release.write_tables(tmp_path)).drop("split", "known_class"),
        query(spark, full_data_dir).drop("split", "known_class"),
    )


def test_pages_with_only_self_links_have_no_embedding(spark, tmp_path):
    names = [f"P{i}" for i in range(8)]
    release = Release(
        dump_labels=[label(name, name) for name in names],
        dump_links=[make_link_triple(name, name) for name in names],
    )
    assert queries.page_embeddings(spark, release.write_tables(tmp_path)).count() == 0


def test_flags_page_with_wrong_type(spark, planted_dir):
    flagged = queries.flag_wrong_types(spark, planted_dir).select(
        "uri", "class_uri", "likely_class"
    )
    assert_same_rows(
        flagged, [(uri("P0"), *map(Vocabulary().class_uri, ("Place", "Person")))]
    )


def test_clusters_recover_the_planted_topics(spark, planted_dir):
    rows = to_sorted_rows(
        vectors.cluster_pages(load_graph(spark, planted_dir), topics=3)
    )
    assert (uri("Alone"), None, None, None) in rows
    clusters = group_by_key(
        ((size, frozenset(categories)), page)
        for page, _, size, categories in rows
        if size
    )
    assert clusters == {
        (50, frozenset(uri(f"Category:T{topic}_{n}") for n in range(4))): {
            uri(f"P{i}") for i in range(topic, 150, 3)
        }
        for topic in range(3)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_page_class,
        queries.flag_wrong_types,
        queries.predict_missing_links,
        queries.suggest_categories,
        queries.page_embeddings,
        queries.cluster_pages,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
