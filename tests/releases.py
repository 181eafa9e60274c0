"""Builders for small test releases. All names and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripleloom.vocabulary import (
    BROADER,
    CATEGORIES,
    DUMPS,
    LABELS,
    LINKS,
    REDIRECTS,
    TYPES,
    WIKI,
)
from tripleloom.vocabulary import DEFAULT_VOCABULARY as WORDS

START_TIME = datetime(2025, 3, 8, 12, tzinfo=UTC)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FEED_SCHEMA = pa.schema(
    {
        "change_id": pa.int64(),
        "changed_at": _TIMESTAMP_TYPE,
        "published_at": _TIMESTAMP_TYPE,
        "dump": pa.string(),
        "op": pa.string(),
        "value": pa.string(),
    }
)
REGISTRY_SCHEMA = pa.schema(
    {
        "node_id": pa.int64(),
        "label": pa.string(),
        "uri": pa.string(),
        "loaded_at": _TIMESTAMP_TYPE,
    }
)


def uri(name: str) -> str:
    return WORDS.resource_namespace + name


def address(name: str) -> str:
    return f"http://en.wiki.example/wiki/{name}"


def make_triple(subject: str, predicate: str, obj: str) -> str:
    return f"<{subject}> <{predicate}> <{obj}> ."


def topic(name: str, wiki_name: str | None = None) -> str:
    return make_triple(address(wiki_name or name), WORDS.primary_topic, uri(name))


def label(name: str, text: str, suffix: str = "@en") -> str:
    return f'<{uri(name)}> <{WORDS.label}> "{text}"{suffix} .'


def make_link_triple(source: str, target: str) -> str:
    return make_triple(uri(source), WORDS.page_link, uri(target))


def redirect(name: str, target: str) -> str:
    return make_triple(uri(name), WORDS.redirect, uri(target))


def make_category_triple(name: str, category: str) -> str:
    return make_triple(uri(name), WORDS.subject, WORDS.category_prefix + category)


def broader(child: str, parent: str) -> str:
    return make_triple(
        WORDS.category_prefix + child, WORDS.broader, WORDS.category_prefix + parent
    )


def make_type_triple(name: str, class_name: str) -> str:
    return make_triple(uri(name), WORDS.type, WORDS.class_uri(class_name))


def change(
    change_id: int,
    minutes: float,
    dump: str | None,
    op: str | None,
    line: str | None,
    delay: float = 1,
) -> tuple:
    """Build a feed row for a change made `minutes` after `START_TIME` and published `delay` minutes later."""
    changed_at = START_TIME + timedelta(minutes=minutes)
    return change_id, changed_at, changed_at + timedelta(minutes=delay), dump, op, line


def write_rows(rows: list[tuple], schema: pa.Schema, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Release:
    """An in-memory release containing dump lines, a change feed and a node registry."""

    def __init__(self, **lines: list[str]):
        self.lines = {dump: list(lines.get(dump, [])) for dump in (*DUMPS, REDIRECTS)}
        self.feed: list[tuple] = []
        self.registry: list[tuple] = []

    def write_tables(self, output_dir: Path) -> str:
        for dump, lines in self.lines.items():
            rows = [(line,) for line in lines]
            write_rows(
                rows, pa.schema({"value": pa.string()}), output_dir / f"{dump}.parquet"
            )
        write_rows(self.feed, FEED_SCHEMA, output_dir / "change_feed.parquet")
        write_rows(self.registry, REGISTRY_SCHEMA, output_dir / "node_registry.parquet")
        return str(output_dir)

    def write_text(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for dump, lines in self.lines.items():
            (output_dir / f"{dump}.nt").write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        return str(output_dir)


def build_tiny_release() -> Release:
    """Build a release small enough to compute the expected results by hand."""
    return Release(
        dump_wiki=[
            "# started",
            topic("Alpha"),
            topic("Beta"),
            topic("File:X.png"),
            topic("Bad")[:-2],
        ],
        dump_labels=[
            label("Alpha", r'The \"A\" + "B" '),
            label("Cpp", "C%2B%2B"),
            label("Pct", "100%"),
            label("De", "Titel", "@de"),
        ],
        dump_links=[
            make_link_triple("Alpha", "Beta"),
            make_link_triple("Alpha", "Beta"),
            make_link_triple("Beta", "Beta"),
            make_link_triple("Alpha", "Category:Letters"),
            make_link_triple("Alpha", "Missing"),
            make_link_triple("Cpp", "Alpha").replace("WikiLink", "WikiLinkText"),
        ],
        dump_categories=[
            make_category_triple("Alpha", "Greek_letters"),
            make_category_triple("Missing", "Lonely"),
            "log text",
        ],
        dump_broader=[
            broader("Greek_letters", "Lonely"),
            broader("Greek_letters", "Unused"),
        ],
        dump_types=[
            make_type_triple("Beta", "Soccer_Club"),
            make_type_triple("Alpha__1", ""),
        ],
    )


def build_edge_case_release() -> Release:
    """Build a release with a hub, long lists, chains, cycles, ties and parser edge cases."""
    rng = random.Random(7)
    release = Release()
    # U+FF5E sorts before the emoji by code point, but after it in UTF-16.
    pages = [f"P{i}" for i in range(90)] + [
        "Hub",
        "\uff5e",
        "\U0001f600",
        "Caf%C3%A9",
        "café",
        "A+B",
    ]
    chain = [f"Chain{rng.random():.6f}" for _ in range(13)]
    cycle = [f"Ring{i}" for i in range(4)]
    _add_pages(release, rng, [*pages, *chain, *cycle, "Alone", "Category:C1"])
    _add_links(release, rng, pages, chain, cycle)
    _add_categories(release, rng, pages)
    _add_types(release, rng, pages)
    _add_feed(release, rng, pages)
    _add_redirects(release)
    for lines in release.lines.values():
        lines += _make_edge_case_lines(lines[0]) + rng.choices(
            lines, k=len(lines) // 10
        )
        rng.shuffle(lines)
    release.registry = [
        *(
            (3 * i + 5, "Page", uri(name), START_TIME)
            for i, name in enumerate(pages[::2])
        ),
        (1, "Page", uri("P0"), None),
        (2, "Page", uri("Vanished"), START_TIME),
        (3, "Category", uri("Category:C1"), START_TIME),
        (2**33, "page", uri("P1"), START_TIME),
        (2**34, None, uri("P3"), START_TIME),
        (2**35, "Ontology", None, None),
    ]
    return release


def _make_edge_case_lines(line: str) -> list[str]:
    return [
        "",
        " \t",
        "  # a comment .",
        "\t" + line.replace("> <", ">\t <") + " \t",
        line[:-2] + ".",
        line[:-2],
        line[:-2],
        line + line,
        line + " # remark",
        line + "\u2028",
        line.replace("> <", ">\u00a0<", 1),
        line.replace("> <", "><", 1),
        line.replace("/", " ", 1),
        line[:-1] + "<http://graph.example/> .",
        " _:b0" + line[line.index(">") + 1 :],
        "<> <a> <b> .",
    ]


def _add_pages(release: Release, rng: random.Random, names: list[str]) -> None:
    wiki = release.lines[WIKI]
    labels = release.lines[LABELS]
    for i, name in enumerate(names):
        if i % 7:
            wiki.append(topic(name))
        if i % 5:
            wiki.append(make_triple(uri(name), WORDS.primary_topic_of, address(name)))
        if i % 7 != 3:
            qualifier = rng.choice(
                ["", " (town)", " (a) (b)", " (a (b))", "(c)", " () "]
            )
            labels.append(
                label(
                    name,
                    rng.choice(["Name", "NAME", " Name"]) + f" {i % 30}{qualifier}",
                )
            )
    wiki += [
        topic("P1", "Another"),
        topic("P2", "P1"),
        topic("File:A.png"),
        label("P1", "stray"),
    ]
    wiki.append(f'<{address("P9")}> <{WORDS.primary_topic}> "a literal" .')
    texts = [
        *("", "+", "100%", "%+1", "%zz", "%FF%C3%A9", "%E2%82"),
        *("a%09b%0D%0Ac", "%2525", "tab\there"),
        *(
            'bare " quote',
            '"@de . "',
            "> <",
            "\u2028\u0085",
            "ΟΔΟΣ",
            "οδος",
            "İz",
            "x" * 100_000,
        ),
        *(
            r"\u00E9\t\\u0041\"",
            r"\U0001F600\ufeff",
            r"\uD83D\U00110000\x\u12",
            "end\\",
        ),
    ]
    labels += [label(f"Text{i}", text) for i, text in enumerate(texts)]
    labels += [
        label("P4", text, rng.choice(["@de", "@DE", "@en-GB"])) for text in texts
    ]
    labels += [
        label("P5", "odd", suffix)
        for suffix in ("", "@EN", "^^<http://type.example/t>", "@")
    ]
    labels += [label("P6", "Aardvark"), label("File:A.png", "A")]
    labels.append(make_triple(uri("P8"), WORDS.label, uri("P9")))


def _add_links(
    release: Release,
    rng: random.Random,
    pages: list[str],
    chain: list[str],
    cycle: list[str],
) -> None:
    pairs = [(page, "Hub") for page in pages[5:] for _ in range(2)] + [
        ("P7", "Hub")
    ] * 150
    for i, page in enumerate(pages[10:]):
        pairs += [
            (page, target)
            for target in rng.sample(pages[i % 3 :: 3], rng.randint(0, 5))
        ]
    pairs += [
        (f"P{i}", target) for i in (11, 12, 13) for target in rng.sample(pages, 70)
    ]
    shared_targets = rng.sample(pages, 7)
    pairs += [
        (f"P{i}", target)
        for i in range(4, 10)
        for target in rng.sample(shared_targets, 4 + i % 3)
    ]
    pairs += pairwise(["Hub", *chain])
    pairs += [
        (chain[8], chain[5]),
        (chain[11], chain[10]),
        ("Hub", "P20"),
        *pairwise([*cycle, cycle[0]]),
    ]
    unmatched_targets = [
        "hub",
        "Hub#Top",
        "H%75b_",
        "CAF%C3%A9",
        "A%2Bb",
        "100%",
        "Nowhere",
        "File:A.png",
    ]
    pairs += [
        (rng.choice(pages), target)
        for target in [*unmatched_targets, *unmatched_targets, "Category:C1"]
    ]
    pairs += [
        ("Nowhere", "Hub"),
        ("Nowhere", "Neither"),
        ("File:A.png", "P1"),
        ("Alone", "Alone"),
    ]
    release.lines[LINKS] += [make_link_triple(*pair) for pair in pairs] + [
        make_triple(uri("P1"), WORDS.page_link, "http://elsewhere.example/Hub"),
        make_triple(uri("P1"), WORDS.page_link + "Text", uri("P2")),
        f'<{uri("P1")}> <{WORDS.page_link}> "{uri("P2")}" .',
    ]


def _add_categories(release: Release, rng: random.Random, pages: list[str]) -> None:
    names = [f"C{i}" for i in range(12)] + [
        "Lives",
        "A_b%5Fc+d",
        "50%",
        "Category:Twice",
        "",
    ]
    pairs = [(page, "Lives") for page in pages[::2]] + [("Hub", name) for name in names]
    pairs += [
        (page, rng.choice(names[i % 3 :: 3])) for i, page in enumerate(pages[:80] * 2)
    ]
    pairs += [(page, "Twin") for page in pages[:4]] + [
        (page, "Half") for page in pages[:2]
    ]
    pairs += [
        ("Nowhere", name) for name in ("Empty", "Loop0", "Loop1", "Loop2", "Under")
    ]
    pairs += [("Hub", f"Shelf{i}") for i in range(4)] + [("Nowhere", "Main_topics")]
    release.lines[CATEGORIES] += [make_category_triple(*pair) for pair in pairs] + [
        make_triple(uri("P1"), WORDS.subject, uri("NoPrefix")),
        broader("C1", "C5"),
    ]
    edges = [
        *pairwise(names[:9]),
        ("C3", "Lives"),
        ("C4", "C2"),
        ("C1", "C7"),
        ("C8", "C8"),
    ]
    edges += [
        *pairwise(["Under", "Loop0", "Loop1", "Loop2", "Loop0"]),
        ("Loop1", "Loop1"),
    ]
    edges += [("C9", "Unlisted"), ("Unlisted", "C10"), ("C11", "Twin"), ("C11", "Half")]
    edges += [
        (name, "Main_topics") for name in ("C5", "Lives", "Twin", "Half", "Main_topics")
    ]
    release.lines[BROADER] += [broader(*edge) for edge in edges] + [
        make_category_triple("Category:Empty", "Lives")
    ]


def _add_types(release: Release, rng: random.Random, pages: list[str]) -> None:
    lines = release.lines[TYPES]
    for i, page in enumerate(pages[:75]):
        root_class = ("Person", "Organisation", "Place")[i % 3]
        lines += [
            make_type_triple(page, root_class),
            make_triple(uri(page), WORDS.type, "http://vocab.example/owl#Thing"),
        ]
        lines.append(make_type_triple(page, f"{root_class}_{rng.randrange(3)}"))
        if root_class == "Person" and i:
            lines.append(
                make_triple(uri(page), WORDS.type, "http://schema.example/Person")
            )
    lines += [
        make_type_triple("Hub", name)
        for name in ("Person", "Organisation", "Place", "", "10%", "a#b/R%26D")
    ]
    lines += [
        make_type_triple("P1__1", "Step"),
        make_triple(uri("P2"), WORDS.type, "urn:kind:Unsorted"),
    ]


def _add_redirects(release: Release) -> None:
    pairs = [(f"Alias{i}", "Hub") for i in range(40)] + [
        ("hub", "Alias0"),
        ("Ring1", "Ring2"),
    ]
    pairs += pairwise(
        ["Nowhere", "P30", "Old1", "Old2", "P31", "Old3", "Old4", "P7", "Hub"]
    )
    pairs += pairwise(["P40", "Loop", "P41", "P42", "Loop"])
    pairs += [
        ("P43", "P43"),
        ("P43", "P44"),
        ("P45", "Void"),
        ("P46", "P48"),
        ("P46", "P47"),
    ]
    pairs += [
        ("Alone", "P1"),
        ("P50", "File:A.png"),
        ("Category:C1", "P51"),
        ("P1__1", "P1"),
    ]
    release.lines[REDIRECTS] += [redirect(*pair) for pair in pairs] + [
        make_triple(uri("P52"), WORDS.redirect + "Proposed", uri("P1")),
        f'<{uri("P53")}> <{WORDS.redirect}> "{uri("P1")}" .',
    ]


def _add_feed(release: Release, rng: random.Random, pages: list[str]) -> None:
    existing_triples = [
        (dump, line) for dump in DUMPS for line in rng.sample(release.lines[dump], 12)
    ]
    new_triples = [(WIKI, topic(f"New{i}")) for i in range(4)] + [
        (LABELS, label("Nowhere", "Now here"))
    ]
    new_triples += [
        (LINKS, make_link_triple(page, f"New{i % 4}"))
        for i, page in enumerate(pages[:30])
    ]
    changes = (
        rng.choices(existing_triples + new_triples, k=200)
        + [(LINKS, make_link_triple("P7", "Hub"))] * 100
    )
    change_ids = iter(rng.sample(range(10**12), 400))

    def add_change(
        minutes: float,
        dump: str | None,
        op: str | None,
        line: str | None,
        delay: float = 1,
    ):
        release.feed.append(change(next(change_ids), minutes, dump, op, line, delay))

    for dump, line in changes:
        whitespace_variant = line.replace("> <", rng.choice(["> <", ">\t<"]), 1)
        delay = rng.choice([1, 1, 60, 60.001, 3000, -5])
        add_change(
            15 * rng.randrange(200),
            dump,
            rng.choice(["add", "add", "remove"]),
            whitespace_variant,
            delay,
        )
    add_change(4000, WIKI, "remove", topic("P3"))
    add_change(4000, LABELS, "remove", label("P6", "Aardvark"))
    add_change(4000, LABELS, "add", label("Broken", "two\nlines"))
    add_change(1440, WIKI, "add", topic("Awaited"))
    for minutes in (-0.05, 0, 1440, 1440.05):
        add_change(minutes, LINKS, "add", make_link_triple("P1", "Awaited"))
    valid_line = make_link_triple("P1", "P2")
    for dump, op, line in [
        *((dump, "add", valid_line) for dump in (None, "DUMP_LINKS", "dump_links ")),
        *((LINKS, op, valid_line) for op in (None, "Add")),
        *(
            (LINKS, "add", line)
            for line in (None, "", valid_line[:-1], valid_line + "\n")
        ),
    ]:
        add_change(5, dump, op, line)
    release.feed.append((next(change_ids), None, START_TIME, LINKS, "add", valid_line))
    release.feed += rng.choices(release.feed, k=40)
    rng.shuffle(release.feed)
