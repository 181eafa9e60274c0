"""The property graph of one release, built part by part as it is asked for."""

import threading
from collections.abc import Callable, Mapping
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit

from tripleloom.operators import nodes, pages, relationships
from tripleloom.operators.frames import union_all
from tripleloom.operators.nodes import Nodes
from tripleloom.operators.redirects import follow_redirects, redirected_links
from tripleloom.operators.rules import get_dump_rule
from tripleloom.operators.skew import salted_join, salted_joins, tiled_join
from tripleloom.operators.triples import filter_lines_by_iris, parse_triples
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import (
    CATEGORY,
    DEFAULT_VOCABULARY,
    LABELS,
    CATEGORY_MEMBERSHIP,
    NODE_LABELS,
    ONTOLOGY,
    PAGE,
    PAGE_LINK,
    REDIRECT,
    SUBCATEGORY,
    TYPE_ASSIGNMENT,
    WIKI,
    RelationshipKind,
    Vocabulary,
)

_CATEGORY_COUNT_THRESHOLD = 32


def _built_once(build: Callable) -> Callable:
    """Remember a method's results in its graph. Several threads may ask at the same time."""

    @wraps(build)
    def part(graph: "KnowledgeGraph", *arguments):
        key = (build.__name__, *arguments)
        with graph._locks.setdefault(key, threading.Lock()):
            if key not in graph._parts:
                graph._parts[key] = build(graph, *arguments)
            return graph._parts[key]

    return part


class KnowledgeGraph:
    """Nodes and relationships over `stored`, which gives a dump's raw lines or parsed triples.

    The methods give the graph as it is loaded: ids from one shared space, repeats kept. The
    properties give it as it is analysed: each label numbered from 0, each relationship once. A
    part is computed and staged on first use, so analyses of one graph share that work.

    Set `keeps_pairs` if the graph is both loaded and analysed, so that ends are looked up once.
    """

    keeps_pairs = False

    def __init__(
        self,
        spark: SparkSession,
        stored: Callable[[str], DataFrame],
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    ):
        self.spark = spark
        self.vocabulary = vocabulary
        self._stored = stored
        self._parts: dict[tuple, object] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    @classmethod
    def from_dumps(cls, dumps: Dumps) -> "KnowledgeGraph":
        return cls(dumps.spark, dumps.stored, dumps.vocabulary)

    @classmethod
    def from_triples(
        cls, triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
    ) -> "KnowledgeGraph":
        """The graph of one table of parsed triples, best one that is partitioned by `dump`."""

        def of_dump(dump: str) -> DataFrame:
            return triples.filter(col("dump") == dump)

        return cls(triples.sparkSession, of_dump, vocabulary)

    def prepare(self, *parts: str) -> "KnowledgeGraph":
        """Build the named properties side by side instead of one after the other."""
        run_concurrently(self.spark, *(partial(getattr, self, part) for part in parts))
        return self

    def triples(self, dump: str) -> DataFrame:
        rows = self._stored(dump)
        return rows if "subject" in rows.columns else parse_triples(rows)

    @_built_once
    def wiki_links(self) -> DataFrame:
        return pages.wiki_links(self._relevant(WIKI), self.vocabulary)

    @_built_once
    def page_names(self) -> DataFrame:
        return pages.page_names(self._relevant(LABELS), self.vocabulary)

    def page_values(self) -> DataFrame:
        """(uri, wiki_url, title) of every page, for work that needs no ids."""
        return pages.join_pages(self.wiki_links(), self.page_names())

    @_built_once
    def candidates(self, kind: RelationshipKind) -> DataFrame:
        """(start_uri, end_uri) as stated, whether or not the ends are nodes."""
        return relationships.candidates(
            self._relevant(kind.dump), kind, self.vocabulary
        )

    def named_uris(self, label: str) -> DataFrame:
        """A `uri` for every triple that makes a node of this label, so with repeats."""
        if label == PAGE:
            return (
                self.wiki_links()
                .select("uri")
                .unionByName(self.page_names().select("uri"))
            )
        stated = self.candidates(
            CATEGORY_MEMBERSHIP if label == CATEGORY else TYPE_ASSIGNMENT
        )
        return stated.select(col("start_uri").alias("uri"))

    def named_nodes(self) -> DataFrame:
        """(uri, label): the `named_uris` of all labels."""
        return union_all(
            self.named_uris(x).withColumn("label", lit(x)) for x in NODE_LABELS
        )

    @_built_once
    def uris(self, label: str) -> DataFrame:
        """The `uri` of every node of a label, once, for work that needs no ids."""
        return stage(self.named_uris(label).distinct())

    def node_values(self, label: str) -> DataFrame:
        """The `uri` and the properties of every node of a label."""
        if label == PAGE:
            return self.page_values()
        return nodes.with_titles_from_uris(
            label, self.named_uris(label), self.vocabulary
        )

    @_built_once
    def numbered(self, label: str) -> Nodes:
        """The nodes of a label, numbered from 0."""
        return Nodes.numbered(label, self.node_values(label))

    def node_counts(self, *labels: str) -> dict[str, int]:
        """The numbers of nodes by label. Their tables are built side by side."""
        tables = run_concurrently(
            self.spark, *(partial(self.numbered, label) for label in labels)
        )
        return {table.label: table.count for table in tables}

    @_built_once
    def first_id(self, label: str) -> int:
        """Where a label's ids begin. Pages come first, then categories, then classes."""
        counts = self.node_counts(*NODE_LABELS[: NODE_LABELS.index(label) + 1])
        return sum(counts.values()) - counts[label]

    def nodes(self, label: str) -> DataFrame:
        """(id, label, uri, properties) with ids from the shared space."""
        first_id = self.first_id(label)
        return self.numbered(label).starting_at(first_id)

    def node_index(self) -> DataFrame:
        """(label, uri, id) of every node. A URI with two labels is two nodes."""
        self.node_counts(*NODE_LABELS)
        return union_all(
            self.nodes(label).select("label", "uri", "id") for label in NODE_LABELS
        )

    def relationships(
        self,
        kind: RelationshipKind,
        indexes: Mapping[str, DataFrame] | None = None,
        **marks: Column,
    ) -> DataFrame:
        """(start_id, end_id, type, start_uri, end_uri) where both ends are nodes.

        `indexes` holds the (uri, id) of the nodes by label, if they are not this graph's own.
        `marks` are further columns, made from the URIs before the lookups. A URI that is needed
        only for them is then not shuffled again once it has been looked up.
        """
        starts, ends = (
            indexes[label] if indexes else self.nodes(label) for label in kind.labels
        )
        pairs = self.candidates(kind).withColumns(marks)
        sample = partial(self._sample, kind)
        return relationships.encode(pairs, starts, ends, kind.type, sample)

    def numbered_relationships(
        self, kind: RelationshipKind, **marks: Column
    ) -> DataFrame:
        """`relationships` between the `numbered` nodes, whose ids count from 0 for each label."""
        indexes = {
            label: self.numbered(label).rows for label in self.node_counts(*kind.labels)
        }
        return self.relationships(kind, indexes, **marks)

    @_built_once
    def id_pairs(self, kind: RelationshipKind) -> DataFrame:
        """(src, dst): the ids of `numbered_relationships`, with repeats."""
        pairs = self.numbered_relationships(kind).selectExpr(
            "start_id AS src", "end_id AS dst"
        )
        return stage(pairs) if self.keeps_pairs else pairs

    def mark_known_ends(
        self, kind: RelationshipKind, pairs: DataFrame | None = None
    ) -> DataFrame:
        """The candidates of a kind, or rows made from them, with `has_start` and `has_end`."""
        # Categories and classes are made from the starts of these two kinds.
        starts = (
            None
            if kind in (CATEGORY_MEMBERSHIP, TYPE_ASSIGNMENT)
            else self.uris(kind.start_label)
        )
        ends = self.uris(kind.end_label)
        if pairs is not None:
            return relationships.mark_known_ends(pairs, starts, ends)
        sample = partial(self._sample, kind)
        return relationships.mark_known_ends(
            self.candidates(kind), starts, ends, sample
        )

    def fold(self, rows: DataFrame, *names: str) -> DataFrame:
        """Put the page that each of the columns `names` stands for in its place.

        `is_folded` marks the rows in which that changed a name. Only a `FoldedGraph` has any.
        """
        return rows.withColumn("is_folded", lit(False))

    @property
    def page_uris(self) -> DataFrame:
        return self.uris(PAGE)

    @property
    def pages(self) -> Nodes:
        return self.numbered(PAGE)

    @property
    def categories(self) -> Nodes:
        return self.numbered(CATEGORY)

    @property
    def classes(self) -> Nodes:
        return self.numbered(ONTOLOGY)

    @property
    @_built_once
    def links(self) -> DataFrame:
        """(src, dst): the different links between two different pages."""
        return stage(self.id_pairs(PAGE_LINK).filter("src <> dst").distinct())

    @property
    @_built_once
    def neighbours(self) -> DataFrame:
        """(src, dst) in both directions for pages that a link joins in either."""
        return stage(relationships.undirected(self.links))

    @property
    @_built_once
    def memberships(self) -> DataFrame:
        """(category, page): the different pages of each category."""
        return stage(
            self.id_pairs(CATEGORY_MEMBERSHIP).distinct().toDF("category", "page")
        )

    @property
    @_built_once
    def hierarchy(self) -> DataFrame:
        """(src, dst): the different edges from a parent category to a child, self-loops too."""
        return stage(self.id_pairs(SUBCATEGORY).distinct())

    @property
    @_built_once
    def typings(self) -> DataFrame:
        """(class, page): the different pages of each class."""
        return stage(self.id_pairs(TYPE_ASSIGNMENT).distinct().toDF("class", "page"))

    @property
    @_built_once
    def widely_filed(self) -> DataFrame:
        """(id, categories) of the pages with too many categories to list them for every link."""
        counts = self.memberships.groupBy("page").count().toDF("id", "categories")
        return stage(counts.filter(col("categories") > _CATEGORY_COUNT_THRESHOLD))

    @property
    @_built_once
    def inner_links(self) -> DataFrame:
        """(category, src, dst): the links between two pages of one category.

        The categories of one end are looked up at the other. If an end has very many, the end with
        fewer is the one that is listed.
        """
        self.prepare("links", "widely_filed")
        links = relationships.join_endpoint_attributes(
            self.links, self.widely_filed, "left"
        ).selectExpr(
            "src",
            "dst",
            "if(src_categories > zeroifnull(dst_categories), dst, src) AS page",
        )
        listed = tiled_join(links, self.memberships, "page")
        probes = listed.withColumn("page", expr("if(page = src, dst, src)"))
        inner = salted_join(probes, self.memberships, ["category", "page"], "left_semi")
        return stage(inner.select("category", "src", "dst"))

    @property
    @_built_once
    def redirect_targets(self) -> DataFrame:
        """Where each redirected name finally leads. This needs the dump of redirects."""
        return stage(follow_redirects(self.candidates(REDIRECT), self.page_uris))

    def redirected_links(self) -> DataFrame:
        """The links between pages once their ends have followed all redirects."""
        self.prepare("pages", "redirect_targets")
        links = self.candidates(PAGE_LINK)
        sample = partial(self._sample, PAGE_LINK)
        return redirected_links(links, self.pages.rows, self.redirect_targets, sample)

    def in_links(self) -> DataFrame:
        """(id, in_links) of the pages that some other page links to."""
        return self.links.groupBy("dst").count().toDF("id", "in_links")

    def out_links(self) -> DataFrame:
        """(id, out_links) of the pages that link to some other page."""
        return self.links.groupBy("src").count().toDF("id", "out_links")

    def neighbour_counts(self) -> DataFrame:
        """(id, neighbours) of the pages that have any."""
        return self.neighbours.groupBy("src").count().toDF("id", "neighbours")

    def pages_of_classes(self, *class_uris: str) -> DataFrame:
        """(id, classes) of the pages that have any of `class_uris`; `classes` lists which."""
        stated = self.candidates(TYPE_ASSIGNMENT).filter(
            col("start_uri").isin(*class_uris)
        )
        typed = stated.groupBy(col("end_uri").alias("uri")).agg(
            collect_set("start_uri").alias("classes")
        )
        return typed.join(self.pages.rows, "uri").select("id", "classes")

    def _relevant(self, dump: str, fraction: float = 1.0) -> DataFrame:
        """A dump's triples, less the raw lines that lack its predicates and so need no parsing."""
        rows = self._stored(dump)
        rows = rows.sample(fraction, seed=0) if fraction < 1 else rows
        if "subject" in rows.columns:
            return rows
        return parse_triples(
            filter_lines_by_iris(rows, get_dump_rule(dump, self.vocabulary).predicates)
        )

    def _sample(self, kind: RelationshipKind, fraction: float) -> DataFrame:
        """Some of the candidates, for finding hot keys. Only their own lines are parsed."""
        return relationships.candidates(
            self._relevant(kind.dump, fraction), kind, self.vocabulary
        )


class AliasResolvedGraph(KnowledgeGraph):
    """A graph in which each `uri` of `aliases` is no page, but stands for the page `final_uri`."""

    def __init__(self, graph: KnowledgeGraph, aliases: DataFrame):
        super().__init__(graph.spark, graph._stored, graph.vocabulary)
        self._aliases = aliases.select("uri", "final_uri")

    def page_values(self) -> DataFrame:
        return super().page_values().join(self._aliases, "uri", "left_anti")

    def named_uris(self, label: str) -> DataFrame:
        return (
            self.page_values().select("uri")
            if label == PAGE
            else super().named_uris(label)
        )

    def fold(self, rows: DataFrame, *names: str) -> DataFrame:
        folded = super().fold(rows)
        finals = {name: self._aliases.toDF(name, f"final_{name}") for name in names}
        followed = salted_joins(folded, finals, "left")
        for name in names:
            final = col(f"final_{name}")
            followed = followed.withColumns(
                {
                    name: coalesce(final, name),
                    "is_folded": col("is_folded") | final.isNotNull(),
                }
            )
        return followed.select(folded.columns)

    def aliases_with_ids(self, index: DataFrame) -> DataFrame:
        """(uri, final_uri, id): each alias with the id that its page has in `index`."""
        ids = index.selectExpr("uri AS final_uri", "id")
        return salted_join(self._aliases, ids, "final_uri").select(
            "uri", "final_uri", "id"
        )

    def relationships(
        self,
        kind: RelationshipKind,
        indexes: Mapping[str, DataFrame] | None = None,
        **marks: Column,
    ) -> DataFrame:
        """Aliases join the index under their pages' ids, so the URIs stay as they were stated.

        A link between two names of one page is dropped.
        """
        indexes = {
            label: indexes[label] if indexes else self.nodes(label)
            for label in kind.labels
        }
        if PAGE in indexes:
            own = indexes[PAGE].select("uri", "id")
            indexes[PAGE] = own.unionByName(
                stage(self.aliases_with_ids(own).drop("final_uri"))
            )
        if kind != PAGE_LINK:
            return super().relationships(kind, indexes, **marks)
        one_name = col("start_uri") == col("end_uri")
        rows = super().relationships(kind, indexes, **marks, _one_name=one_name)
        return rows.filter("start_id <> end_id OR _one_name").drop("_one_name")


def load_graph(spark: SparkSession, data_dir: str) -> KnowledgeGraph:
    """The graph of the dumps, or of the triple table, in `data_dir`."""
    return KnowledgeGraph.from_dumps(Dumps.find(spark, data_dir))
