"""Boundary tests for the analytics queries, using small releases with hand-computed results."""

from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, to_sorted_rows
from tests.releases import (
    Release,
    broader,
    make_category_triple,
    label,
    make_link_triple,
    make_type_triple,
)
from tripleloom.analytics import queries
from tripleloom.quality.queries import recovered_links


def build_release(num_pages: int, **lines: list[str]) -> Release:
    return Release(
        dump_labels=[label(f"P{i}", "Title") for i in range(num_pages)], **lines
    )


def make_type_triples(class_name: str, page_ids: range) -> list[str]:
    return [make_type_triple(f"P{i}", class_name) for i in page_ids]


def shorten_uris(df: DataFrame) -> list[tuple]:
    """Return the sorted rows with each URI shortened to its last segment."""

    def shorten_uri(value: object) -> object:
        return (
            value.replace(":", "/").rpartition("/")[2]
            if isinstance(value, str)
            else value
        )

    return [tuple(map(shorten_uri, row)) for row in to_sorted_rows(df)]


def test_subclass_requires_at_least_five_pages_and_95_percent_overlap(spark, tmp_path):
    types = make_type_triples("Twenty", range(20)) + make_type_triples(
        "Nineteen", range(19)
    )
    types += make_type_triples("Most", range(2, 40)) + make_type_triples(
        "Five", range(35, 40)
    )
    types += make_type_triples("Four", range(30, 34))
    data_dir = build_release(40, dump_types=types).write_tables(tmp_path)
    assert shorten_uris(queries.class_hierarchy(spark, data_dir)) == [
        ("Five", "Most", 5, 1.0, False),
        ("Nineteen", "Twenty", 19, 1.0, True),
        ("Twenty", "Nineteen", 19, 0.95, True),
    ]
    implied_types = shorten_uris(queries.implied_types(spark, data_dir))
    assert [row[:2] for row in implied_types] == [("P19", "Nineteen")]


def test_rule_requires_at_least_five_pages_and_80_percent_confidence(spark, tmp_path):
    types = make_type_triples("Cat", range(8)) + make_type_triples("Dog", range(8, 16))
    members = {"Exact": [*range(10), 16], "Under": range(1, 10), "Few": range(4)}
    category_triples = [
        make_category_triple(f"P{i}", name)
        for name, page_ids in members.items()
        for i in page_ids
    ]
    data_dir = build_release(
        17, dump_types=types, dump_categories=category_triples
    ).write_tables(tmp_path)
    rules = shorten_uris(queries.category_class_rules(spark, data_dir))
    assert rules == [("Exact", "Cat", 8, 0.8, 1.6, 1)]


def test_class_link_matrix_and_typed_paths(spark, tmp_path):
    types = [
        make_type_triple("P0", "Person"),
        *make_type_triples("Organisation", range(1, 3)),
        make_type_triple("P3", "Place"),
    ]
    pairs = [(0, 1), (0, 1), (0, 2), (0, 3), (0, 4), (1, 3), (2, 3), (3, 3)]
    links = [
        *(make_link_triple(f"P{a}", f"P{b}") for a, b in pairs),
        make_link_triple("P4", "p1#Top"),
    ]
    data_dir = build_release(5, dump_types=types, dump_links=links).write_tables(
        tmp_path
    )
    assert_same_rows(
        shorten_uris(queries.class_link_matrix(spark, data_dir)),
        [
            ("Organisation", "Place", 2, 1.0),
            ("Person", "Organisation", 2, 0.5),
            ("Person", "Place", 1, 0.25),
            ("Person", "no class", 1, 0.25),
        ],
    )
    assert shorten_uris(queries.typed_path_matches(spark, data_dir)) == [
        ("P0", "P3", 2, "P1", True)
    ]
    assert to_sorted_rows(
        recovered_links(spark, data_dir).select("start_id", "end_id")
    ) == [(4, 1)]


def test_category_queries_handle_diamond_with_transitive_edge_and_cycle(
    spark, tmp_path
):
    edges = [
        ("Main_topics", "A"),
        ("Main_topics", "B"),
        "AC",
        "BC",
        "CD",
        "DC",
        "DE",
        "AE",
        "AE",
    ]
    members = {
        "Main_topics": [4],
        "A": [0],
        "B": [1, 2],
        "C": [2, 3],
        "D": [3],
        "E": [5],
    }
    release = build_release(
        6,
        dump_broader=[broader(child, parent) for parent, child in edges],
        dump_categories=[
            make_category_triple(f"P{i}", name)
            for name, page_ids in members.items()
            for i in page_ids
        ],
    )
    data_dir = release.write_tables(tmp_path)
    assert shorten_uris(queries.category_rollup(spark, data_dir)) == [
        ("A", 3, 1, 4),
        ("B", 3, 2, 4),
        ("C", 2, 2, 3),
        ("D", 2, 1, 3),
        ("E", 0, 1, 1),
        ("Main_topics", 5, 1, 6),
    ]
    assert shorten_uris(queries.page_main_topics(spark, data_dir)) == [
        ("P0", "A", 1, 1, 1),
        ("P1", "B", 1, 1, 1),
        ("P2", "B", 1, 1, 2),
        ("P3", "A", 2, 2, 2),
        ("P4", None, None, 0, 0),
        ("P5", "A", 2, 1, 2),
    ]
    assert shorten_uris(queries.redundant_category_rels(spark, data_dir)) == [
        ("A", "E", "Category", 2, "C"),
        ("B", "P2", "Page", 1, "C"),
    ]


def test_category_rollup_collapses_large_strongly_connected_component(spark, tmp_path):
    size = 20_000
    tree_edges = [(f"C{i}", f"C{i // 30}") for i in range(1, size)]
    release = build_release(
        size,
        dump_broader=[
            broader(*edge) for a, b in tree_edges for edge in ((a, b), (b, a))
        ],
        dump_categories=[make_category_triple(f"P{i}", f"C{i}") for i in range(size)],
    )
    rollup_df = queries.category_rollup(spark, release.write_tables(tmp_path))
    assert to_sorted_rows(rollup_df.groupBy(rollup_df.columns[1:]).count()) == [
        (size - 1, 1, size, size)
    ]
