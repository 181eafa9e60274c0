"""Test N-Triples parsing and text functions on synthetic lines, many deliberately malformed."""

import random
import re
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, create_df
from tripleloom.functions import ntriples, text
from tripleloom.operators.triples import parse_triples

IRI_PATTERN = r"<([^<> \t]+)>"
TRIPLE_PATTERN = re.compile(
    rf'[ \t]*{IRI_PATTERN}[ \t]+{IRI_PATTERN}[ \t]+(?:{IRI_PATTERN}|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^{IRI_PATTERN})?)[ \t]*\.[ \t]*',
    re.DOTALL,
)


def parse_test_lines(spark, lines):
    return parse_triples(create_df(spark, [(line,) for line in lines], "value STRING"))


def apply_column_function(spark, function, values):
    df = create_df(spark, [(value,) for value in values], "value STRING")
    return dict(df.select("value", function(col("value"))).collect())


def test_parses_valid_lines_and_drops_invalid_lines(spark):
    cases = {
        "<s> <p> <o> .": ("s", "p", "o", "iri", None, None),
        '\t<s"> \t<p>  <"o">.\t': ('s"', "p", '"o"', "iri", None, None),
        '<s> <p> "" .': ("s", "p", "", "literal", None, None),
        '<s> <p> " a > "b" "@en-GB.': ("s", "p", ' a > "b" ', "literal", "en-GB", None),
        '<s> <p> "1"^^<int> .': ("s", "p", "1", "literal", None, "int"),
        '<s> <p> "a"@en . <s> <p> "b"@de .': (
            "s",
            "p",
            'a"@en . <s> <p> "b',
            "literal",
            "de",
            None,
        ),
    }
    invalid_lines = [
        "<s> <p> <o>",
        "<s> <p> <o> .\n",
        "<s> <p> <o o> .",
        '<s> <p> "a" @en .',
        "_:b <p> <o> .",
    ]
    assert_same_rows(parse_test_lines(spark, [*cases, *invalid_lines]), cases.values())


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    rng = random.Random(1)
    lines = []
    for _ in range(20_000):
        chars = list(
            rng.choice(["<s> <p> <o> .", '<s> <p> "t"@en .', '<s> <p> "t"^^<d> .'])
        )
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'<>" \t.@^x\u00a0\u2028', "^^<", ""]
            )
        lines.append("".join(chars))
    matches = (
        match.groups() for match in map(TRIPLE_PATTERN.fullmatch, lines) if match
    )
    expected = [
        (s, p, iri or literal, "iri" if iri else "literal", lang, datatype)
        for s, p, iri, literal, lang, datatype in matches
    ]
    assert 5_000 < len(expected) < 15_000
    assert_same_rows(parse_test_lines(spark, lines), expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="\r\n")), min_size=20
    )
)
def test_literals_round_trip_through_format_and_parse(spark, literals):
    rows = [("s", "p", literal, "literal", "en", None) for literal in literals]
    triples_df = create_df(
        spark, rows, ", ".join(f"{field} STRING" for field in ntriples.TRIPLE_FIELDS)
    )
    assert_same_rows(
        parse_triples(triples_df.select(ntriples.format_triple_line().alias("value"))),
        rows,
    )


def test_large_literal_is_not_truncated(spark):
    literal = r"\"é\u0041" * 200_000
    triple_df = parse_test_lines(spark, [f'<s> <p> "{literal}"@en .'])
    assert (
        triple_df.select(text.resolve_escapes(col("object"))).first()[0]
        == '"éA' * 200_000
    )


def test_decode_title_matches_url_form_decoding(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "é",
        "+",
        "%",
        "%2",
        "%2B",
        "%25",
        "%09",
        "%0a",
        "%C3",
        "%A9",
        "%E2%82",
        "%FF",
        "-",
    ]
    encoded_titles = {
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3000)
    }
    expected = {
        value: (
            None
            if re.search("%(?![0-9A-Fa-f]{2})", value)
            else re.sub("[\t\r\n]", " ", unquote_plus(value))
        )
        for value in encoded_titles
    }
    assert apply_column_function(spark, text.decode_title, encoded_titles) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        pytest.param(
            lambda uri: text.title_from_name(text.category_name(uri)),
            {
                "r/Category:A_b%5Fc+d": "A b_c d",
                "Category:Category:X": "Category:X",
                "r/X": "",
                "Category:5%": "",
            },
            id="category title",
        ),
        pytest.param(
            lambda uri: text.title_from_name(text.class_name(uri)),
            {
                "o/a#Soccer_Club": "Soccer Club",
                "o#a/R%26D": "R&D",
                "o/": "",
                "urn:x": "",
            },
            id="class title",
        ),
        pytest.param(
            lambda title: text.decode_title(title, plus_as_space=False),
            {"C++%20x": "C++ x", "%+1": None},
            id="plus kept",
        ),
        pytest.param(
            text.resolve_escapes,
            {
                r"\t\b\n\r\f\"\'\\": "\t\b\n\r\f\"'\\",
                r"\\u0041\u005Cn": r"\u0041\n",
                r"\uFEFF\U0001F600\U0010FFFF": "\ufeff\U0001f600\U0010ffff",
                r"\uD83D\U0000DC00\U00110000\u12\x": r"\uD83D\U0000DC00\U00110000\u12\x",
            },
            id="escapes",
        ),
        pytest.param(
            lambda uri: text.normalize_resource_name(uri, "r/"),
            {
                "r/_A__b%20C#x": "a b c",
                "r/%C3%89+": "É+",
                "r/%41%": "%41%",
                "r/A%23b": "a#b",
                "x/A": None,
            },
            id="loose name",
        ),
        pytest.param(
            text.base_name,
            {
                " A (b) (c) ": "a (b)",
                "A (b (c))": "a (b (c))",
                "A(b)": "a(b)",
                "ΟΔΟΣ": "οδος",
            },
            id="base name",
        ),
    ],
)
def test_text_function(spark, function, cases):
    assert apply_column_function(spark, function, cases) == cases
