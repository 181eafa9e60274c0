"""Build and maintain a property graph from encyclopedia N-Triples dumps using Spark."""

from tripleloom.graph import KnowledgeGraph, load_graph
from tripleloom.sources.dumps import Dumps
from tripleloom.vocabulary import Vocabulary

__all__ = ["Dumps", "KnowledgeGraph", "Vocabulary", "load_graph"]
