"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

INT64_MAX = np.iinfo(np.int64).max
# Sentinel below every valid score, since scores are clipped at -INT64_MAX.
NO_SCORE = -INT64_MAX - 1
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class _Node:
    """A node covering rows [`first`, `after`). `box` holds their per-dimension maxima, then minima."""

    first: int
    after: int
    box: np.ndarray
    least_id: int
    children: tuple["_Node", ...]


class TopK:
    """The running top-k (score, id) pairs per query, best first. Ties go to the smaller id.

    Every slot starts at the query's floor, the (score, id) threshold that a candidate must beat.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)

    def beaten(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `scores` (one row per query) that beat the current k-th result."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        rows, columns = np.nonzero(self.beaten(query_indices, scores, ids))
        changed = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        all_queries = np.concatenate([np.repeat(changed, k), query_indices[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


class KDTree:
    """A KD-tree with tight bounding boxes, split at the median of each node's widest dimension.

    `vectors` must be integer-valued: floats if all sums stay exact, otherwise Python ints.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._leaf_size = leaf_size
        self._root = self._split(0, len(ids))

    def _split(self, start: int, end: int) -> _Node:
        vectors = self._vectors[start:end]
        ids = self._ids[start:end]
        high = vectors.max(axis=0)
        low = vectors.min(axis=0)
        children: tuple[_Node, ...] = ()
        if end - start > self._leaf_size:
            order = np.lexsort((ids, vectors[:, (high - low).argmax()].astype(float)))
            vectors[:], ids[:] = vectors[order], ids[order]
            middle = (start + end) // 2
            children = (self._split(start, middle), self._split(middle, end))
        return _Node(start, end, np.concatenate([high, low]), ids.min(), children)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopK) -> int:
        """Update `top_k` with this shard's best matches and return the number of scores computed.

        Runs a best-first branch-and-bound search over batches of queries. A node is pruned for a
        query unless its upper bound beats the current k-th result. Self-matches by id are excluded.
        """
        # The upper bound uses the box maximum for positive query components, the minimum for negative.
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        batches = np.array_split(
            np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
        )
        tiebreaker, num_scored, heap = count(), 0, []
        while heap or batches:
            if not heap:
                heap.append((0, next(tiebreaker), self._root, batches.pop(), INT64_MAX))
            _, _, node, active_indices, bounds = heapq.heappop(heap)
            active_indices = active_indices[
                top_k.beaten(active_indices, bounds, node.least_id).ravel()
            ]
            if not len(active_indices):
                continue
            for child in node.children:
                bounds = _inner_products(signed_parts[active_indices], child.box[None])
                heapq.heappush(
                    heap,
                    (
                        -int(bounds.max()),
                        next(tiebreaker),
                        child,
                        active_indices,
                        bounds,
                    ),
                )
            if not node.children:
                ids = self._ids[node.first : node.after]
                scores = _inner_products(
                    queries[active_indices], self._vectors[node.first : node.after]
                )
                scores[query_ids[active_indices, None] == ids] = NO_SCORE
                top_k.offer(active_indices, scores, ids)
                num_scored += scores.size
        return num_scored


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = np.clip(products, -INT64_MAX, INT64_MAX)
    return products.astype(np.int64)
