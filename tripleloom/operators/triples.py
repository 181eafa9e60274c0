"""Parse raw lines into triples and quarantine malformed lines so they are not silently dropped.

A triple line is `<subject> <predicate> object .`, where the object is an `<IRI>` or a quoted
literal with an optional `@lang` or `^^<datatype>`. Only spaces and tabs count as whitespace.

IRIs cannot contain angle brackets, so a single split on `>` extracts the terms and byte comparisons
validate them. This is cheaper than a regular expression, which is only needed for literals.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tripleloom.functions import ntriples
from tripleloom.functions.ntriples import (
    IRI,
    LITERAL,
    MALFORMED,
    SKIPPED,
    TRIPLE,
    TRIPLE_FIELDS,
)

# Captures the suffix after a literal's text. The text is matched with a plain `.*`: alternating
# between characters and escapes recurses once per character in Java and overflows the stack.
_LITERAL_END = r'(?s)\A".*("(?:@[A-Za-z0-9-]+|\^\^<[^<> \t]+>)?[ \t]*\.[ \t]*)\z'

# Intermediate columns. Each can reference earlier ones and is evaluated only once, even if reused.
_WORKING_COLUMNS = (
    "split(value, '>', 4) AS _pieces",
    *(f"trim(LEADING ' \t' FROM get(_pieces, {i})) AS _term{i}" for i in range(3)),
    *(
        f"if(startswith(_term{i}, '<'), substr(_term{i}, 2), NULL) AS _iri{i}"
        for i in range(3)
    ),
    "if(startswith(_term2, '\"'), concat_ws('>', _term2, get(_pieces, 3)), NULL) AS _literal",
    "concat_ws('', _iri0, _iri1, _iri2) AS _iris",
    f"regexp_extract(_literal, r'{_LITERAL_END}', 1) AS _end",
)

_IS_TRIPLE = """
    _iri0 <> '' AND _iri1 <> ''
    AND NOT (contains(_iris, '<') OR contains(_iris, ' ') OR contains(_iris, '\t'))
    -- There was white space to trim before the predicate and before the object.
    AND _term1 <> get(_pieces, 1) AND _term2 <> get(_pieces, 2)
    -- Only the dot follows the object.
    AND ((_iri2 <> '' AND btrim(get(_pieces, 3), ' \t') = '.') OR _end <> '')
"""

_FIELDS = f"""
    _iri0 AS subject,
    _iri1 AS predicate,
    coalesce(_iri2, substr(_literal, 2, length(_literal) - length(_end) - 1)) AS object,
    if(_iri2 IS NULL, '{LITERAL}', '{IRI}') AS object_kind,
    if(startswith(_end, '"@'), btrim(_end, '"@. \t'), NULL) AS lang,
    if(startswith(_end, '"^^<'), substr(substring_index(_end, '>', 1), 5), NULL) AS datatype
"""


def with_triple_fields(lines: DataFrame) -> DataFrame:
    """Parse `value` and add the `TRIPLE_FIELDS`, which are null if the line is not a triple."""
    # Filters are not pushed down through a generator, so downstream filters on these fields reuse
    # the parsed result instead of each parsing the line again.
    fields = expr(f"inline_outer(if({_IS_TRIPLE}, array(struct({_FIELDS})), NULL))")
    return lines.selectExpr("*", *_WORKING_COLUMNS).select(*lines.columns, fields)


def parse_triples(lines: DataFrame) -> DataFrame:
    """Return one row per triple line, replacing `value` with `TRIPLE_FIELDS`. Keeps duplicates."""
    return with_triple_fields(lines).filter("subject IS NOT NULL").drop("value")


def filter_lines_by_iris(lines: DataFrame, iris: Sequence[str]) -> DataFrame:
    """Keep lines that contain any of `iris` in any position, as a cheap filter before parsing."""
    return lines.filter(
        reduce(or_, (col("value").contains(f"<{iri}>") for iri in iris))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and add its `line_kind`. Only malformed lines keep their `value`."""
    line = col("value")
    line_kind = (
        when(col("subject").isNotNull(), TRIPLE)
        .when(ntriples.is_blank_or_comment(line), SKIPPED)
        .otherwise(MALFORMED)
    )
    classified = with_triple_fields(lines).withColumn("line_kind", line_kind)
    return classified.withColumn("value", when(col("line_kind") == MALFORMED, line))


def select_valid_triples(classified: DataFrame) -> DataFrame:
    """Select the valid triples from classified lines."""
    return classified.filter("subject IS NOT NULL").select("dump", *TRIPLE_FIELDS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Return (dump, value, reason) for each line classified as malformed. Keeps duplicates."""
    reason = ntriples.reject_reason(col("value")).alias("reason")
    return classified.filter(col("line_kind") == MALFORMED).select(
        "dump", "value", reason
    )
