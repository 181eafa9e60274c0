"""Filter rules that select which triples to import from each dump.

Operators and reports share these rules, so filtering and reporting stay consistent.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tripleloom.functions.ntriples import IRI, LITERAL
from tripleloom.vocabulary import (
    BROADER,
    CATEGORIES,
    LABELS,
    LINKS,
    REDIRECTS,
    TYPES,
    WIKI,
    Vocabulary,
)


@dataclass(frozen=True)
class DumpRule:
    """A dump's accepted predicates, required object kind and excluded resource prefixes."""

    predicates: tuple[str, ...]
    object_kind: str = IRI
    excluded_prefixes: tuple[str, ...] = ()

    def has_predicate(self) -> Column:
        return col("predicate").isin(*self.predicates)

    def has_object_kind(self) -> Column:
        return col("object_kind") == self.object_kind

    def is_excluded(self) -> Column:
        iri_cols = ("subject", "object") if self.object_kind == IRI else ("subject",)
        checks = (
            col(c).startswith(prefix)
            for c in iri_cols
            for prefix in self.excluded_prefixes
        )
        return reduce(or_, checks, lit(False))

    def accepts(self) -> Column:
        return self.has_predicate() & self.has_object_kind() & ~self.is_excluded()


def get_dump_rule(dump: str, vocabulary: Vocabulary) -> DumpRule:
    file_prefixes = (vocabulary.file_prefix,)
    non_page_prefixes = (*file_prefixes, vocabulary.category_prefix)
    category_rule = DumpRule((vocabulary.subject, vocabulary.broader))
    return {
        WIKI: DumpRule((vocabulary.primary_topic,), IRI, file_prefixes),
        LABELS: DumpRule((vocabulary.label,), LITERAL, file_prefixes),
        LINKS: DumpRule((vocabulary.page_link,), IRI, non_page_prefixes),
        REDIRECTS: DumpRule((vocabulary.redirect,), IRI, non_page_prefixes),
        CATEGORIES: category_rule,
        BROADER: category_rule,
        TYPES: DumpRule((vocabulary.type,)),
    }[dump]


def import_filter(dump: str, vocabulary: Vocabulary) -> Column:
    """Build a filter for the triples or changes that belong to `dump` and pass its import rule."""
    return (col("dump") == dump) & get_dump_rule(dump, vocabulary).accepts()
