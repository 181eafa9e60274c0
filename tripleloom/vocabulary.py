"""Dump names, RDF vocabulary, and the property graph's node labels and relationship types."""

from dataclasses import dataclass, replace

# The six dumps that make up a release.
WIKI = "dump_wiki"
LABELS = "dump_labels"
LINKS = "dump_links"
CATEGORIES = "dump_categories"
BROADER = "dump_broader"
TYPES = "dump_types"
DUMPS = (WIKI, LABELS, LINKS, CATEGORIES, BROADER, TYPES)
# An additional dump, required only by the redirect jobs.
REDIRECTS = "dump_redirects"

# Node labels, in the order of their id ranges.
PAGE = "Page"
CATEGORY = "Category"
ONTOLOGY = "Ontology"
NODE_LABELS = (PAGE, CATEGORY, ONTOLOGY)

# Relationship types.
HAS_LINK = "HAS_LINK"
HAS_CATEGORY = "HAS_CATEGORY"
HAS_ONTOLOGY = "HAS_ONTOLOGY"


@dataclass(frozen=True)
class RelationshipKind:
    """A relationship type with its source dump and required start and end node labels."""

    dump: str
    start_label: str
    type: str
    end_label: str

    @property
    def labels(self) -> tuple[str, str]:
        return self.start_label, self.end_label


PAGE_LINK = RelationshipKind(LINKS, PAGE, HAS_LINK, PAGE)
CATEGORY_MEMBERSHIP = RelationshipKind(CATEGORIES, CATEGORY, HAS_CATEGORY, PAGE)
SUBCATEGORY = RelationshipKind(BROADER, CATEGORY, HAS_CATEGORY, CATEGORY)
TYPE_ASSIGNMENT = RelationshipKind(TYPES, ONTOLOGY, HAS_ONTOLOGY, PAGE)
RELATIONSHIP_KINDS = (PAGE_LINK, CATEGORY_MEMBERSHIP, SUBCATEGORY, TYPE_ASSIGNMENT)
# Redirects are resolved but never loaded into the graph.
REDIRECT = RelationshipKind(REDIRECTS, PAGE, "REDIRECTS_TO", PAGE)

# Standard predicate IRIs from FOAF, RDF Schema, RDF, Dublin Core and SKOS.
STANDARD_PREDICATES = {
    "primary_topic": "http://xmlns.com/foaf/0.1/primaryTopic",
    "primary_topic_of": "http://xmlns.com/foaf/0.1/isPrimaryTopicOf",
    "label": "http://www.w3.org/2000/01/rdf-schema#label",
    "type": "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
    "subject": "http://purl.org/dc/terms/subject",
    "broader": "http://www.w3.org/2004/02/skos/core#broader",
}


@dataclass(frozen=True)
class Vocabulary:
    """The namespaces, predicates and title settings of a knowledge base.

    If `title_language` is None, any label can be a page's title, with or without a language tag.
    """

    resource_namespace: str = "http://kb.example/resource/"
    ontology_namespace: str = "http://kb.example/ontology/"
    primary_topic: str = "http://vocab.example/foaf/primaryTopic"
    primary_topic_of: str = "http://vocab.example/foaf/isPrimaryTopicOf"
    label: str = "http://vocab.example/rdfs#label"
    type: str = "http://vocab.example/rdf#type"
    subject: str = "http://vocab.example/terms/subject"
    broader: str = "http://vocab.example/skos#broader"
    title_language: str | None = "en"
    plus_as_space: bool = True

    def changed(
        self, base: str | None = None, **fields: str | bool | None
    ) -> "Vocabulary":
        """Return a copy with `fields` overridden.

        A `base` IRI sets the namespaces and standard predicates; `fields` take precedence.
        """
        if base is None:
            return replace(self, **fields)
        namespaces = {
            "resource_namespace": f"{base.rstrip('/')}/resource/",
            "ontology_namespace": f"{base.rstrip('/')}/ontology/",
        }
        return replace(self, **STANDARD_PREDICATES | namespaces | fields)

    @property
    def page_link(self) -> str:
        return f"{self.ontology_namespace}wikiPageWikiLink"

    @property
    def redirect(self) -> str:
        return f"{self.ontology_namespace}wikiPageRedirects"

    @property
    def file_prefix(self) -> str:
        return f"{self.resource_namespace}File:"

    @property
    def category_prefix(self) -> str:
        return f"{self.resource_namespace}Category:"

    def class_uri(self, name: str) -> str:
        return f"{self.ontology_namespace}{name}"


DEFAULT_VOCABULARY = Vocabulary()
