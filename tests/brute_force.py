"""In-memory reference implementations of standard graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.compare import run_sql_definition, to_sorted_rows


class Graph:
    def __init__(self, vertices: Iterable, edges: Iterable[tuple]):
        self.vertices = sorted(vertices)
        self.edges = sorted(set(edges))
        self.after = {vertex: set() for vertex in self.vertices}
        for source, target in self.edges:
            self.after[source].add(target)

    @classmethod
    def of_pages(cls, data_dir: str) -> "Graph":
        return cls(
            run_sql_definition("page_nodes", data_dir)["uri"].to_pylist(),
            to_sorted_rows(run_sql_definition("links", data_dir)),
        )

    def reversed(self) -> "Graph":
        return Graph(self.vertices, ((target, source) for source, target in self.edges))

    def undirected(self) -> "Graph":
        return Graph(self.vertices, self.edges + self.reversed().edges)

    def within(self, vertex_subset: set) -> "Graph":
        return Graph(
            vertex_subset,
            (edge for edge in self.edges if vertex_subset.issuperset(edge)),
        )

    def shortest_paths(self, source) -> dict:
        """Return the distance and number of shortest paths to each reachable vertex."""
        visited, frontier, distance = {}, {source: 1}, 0
        while frontier:
            visited |= {
                vertex: (distance, n_paths) for vertex, n_paths in frontier.items()
            }
            next_frontier = Counter()
            for vertex, n_paths in frontier.items():
                next_frontier.update(
                    {v: n_paths for v in self.after[vertex] if v not in visited}
                )
            frontier, distance = next_frontier, distance + 1
        return visited

    def reachable(self, source) -> set:
        return set(self.shortest_paths(source))

    def page_rank(self, seeds: set) -> dict:
        restart = {vertex: (vertex in seeds) / len(seeds) for vertex in self.vertices}
        scores = restart
        for _ in range(20):
            dangling_mass = sum(
                score for vertex, score in scores.items() if not self.after[vertex]
            )
            contribs = {
                vertex: dangling_mass * weight for vertex, weight in restart.items()
            }
            for source, target in self.edges:
                contribs[target] += scores[source] / len(self.after[source])
            scores = {
                vertex: 0.15 * restart[vertex] + 0.85 * contribs[vertex]
                for vertex in scores
            }
        return scores

    def core_numbers(self) -> dict:
        remaining = {vertex: set(neighbors) for vertex, neighbors in self.after.items()}
        cores, core_number = {}, 0
        while remaining:
            vertex = min(remaining, key=lambda v: len(remaining[v]))
            cores[vertex] = core_number = max(core_number, len(remaining[vertex]))
            for neighbor in remaining.pop(vertex):
                remaining[neighbor].remove(vertex)
        return cores

    def propagated_labels(self) -> dict:
        labels = {vertex: vertex for vertex in self.vertices}
        for _ in range(10):
            votes = {
                v: Counter(labels[w] for w in neighbors | {v})
                for v, neighbors in self.after.items()
            }
            labels = {
                v: min((-n, label) for label, n in counts.items())[1]
                for v, counts in votes.items()
            }
        return labels

    def modularity(self, community: dict) -> float:
        n_internal = sum(
            community[source] == community[target] for source, target in self.edges
        )
        volumes = Counter(community[source] for source, _ in self.edges)
        return n_internal / len(self.edges) - sum(
            (v / len(self.edges)) ** 2 for v in volumes.values()
        )

    def betweenness(self) -> dict:
        """Compute betweenness centrality with Brandes's algorithm, vectorized per BFS layer."""
        n_vertices = len(self.vertices)
        src, dst = np.searchsorted(self.vertices, self.edges).T
        centrality = np.zeros(n_vertices)
        for source in range(n_vertices):
            n_paths = np.eye(1, n_vertices, source)[0]
            layers = []
            while len(
                layer := np.flatnonzero((n_paths > 0)[src] & (n_paths == 0)[dst])
            ):
                n_paths += np.bincount(dst[layer], n_paths[src[layer]], n_vertices)
                layers.append((src[layer], dst[layer]))
            dependency = np.zeros(n_vertices)
            for pred, succ in reversed(layers[1:]):
                dependency += np.bincount(
                    pred,
                    n_paths[pred] / n_paths[succ] * (1 + dependency[succ]),
                    n_vertices,
                )
            centrality += dependency / ((n_vertices - 1) * (n_vertices - 2))
        return dict(zip(self.vertices, centrality.tolist(), strict=True))


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups
