"""N-Triples field names and helpers for classifying and serializing dump lines."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat, lit, replace, when

TRIPLE_FIELDS = ("subject", "predicate", "object", "object_kind", "lang", "datatype")

# Object types.
IRI = "iri"
LITERAL = "literal"

# Line types.
TRIPLE = "triple"
SKIPPED = "skipped"
MALFORMED = "malformed"


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*(?:#|\z)")


def reject_reason(line: Column) -> Column:
    """Return the reason a malformed line cannot be parsed as a triple."""
    trimmed = btrim(line, lit(" \t"))
    return (
        when(trimmed.startswith("_:"), "blank_node")
        .when(~trimmed.endswith("."), "no_final_dot")
        .otherwise("bad_terms")
    )


def format_triple_line() -> Column:
    """Serialize the `TRIPLE_FIELDS` columns as an N-Triples line, escaping line breaks."""

    def wrap_field(prefix: str, field: str, suffix: str) -> Column:
        return concat(lit(prefix), field, lit(suffix))

    literal_suffix = coalesce(
        wrap_field("@", "lang", ""), wrap_field("^^<", "datatype", ">"), lit("")
    )
    literal = concat(wrap_field('"', "object", '"'), literal_suffix)
    line = concat(
        wrap_field("<", "subject", "> "),
        wrap_field("<", "predicate", "> "),
        when(col("object_kind") == IRI, wrap_field("<", "object", ">")).otherwise(
            literal
        ),
        lit(" ."),
    )
    line = replace(line, lit("\n"), lit(r"\u000A"))
    return replace(line, lit("\r"), lit(r"\u000D"))
