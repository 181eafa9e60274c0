"""Per-block steps that aggregate vertex vectors over neighbourhoods.

The block state holds each vertex's `sums` and the number of `terms` in them. The initial sums are
small integers and are sent as integers. Intermediate values are never rounded.
"""

from collections.abc import Iterator

import numpy as np

from tripleloom.algorithms.blocks import Arrays, Block, compute_xxh64, find_run_starts

DIMENSIONS = 32
_ROW_BATCH_SIZE = 1 << 15
# Roughly this many small-integer vectors compress to the size of one floating-point vector.
_PREAGGREGATION_THRESHOLD = 12


def start(block: Block, seed: int, feature_weight: int) -> None:
    """Initialize the sums with a sign for each bit of the neighbour hashes and feature `bits`."""
    sums = np.zeros((len(block.ids), DIMENSIONS), np.int64)
    neighbour_hashes = compute_xxh64(*block.heard("id"), seed).view(np.int64)
    feature_vertices = np.searchsorted(block.ids, block.state.pop("id"))
    features = (feature_vertices, block.state.pop("bits"), feature_weight)
    for vertex_idx, bits, weight in ((block.receivers, neighbour_hashes, 1), features):
        for dim in range(DIMENSIONS):
            signs = np.bincount(vertex_idx, (bits >> dim & 1) * 2 - 1, len(sums))
            sums[:, dim] += weight * signs.astype(np.int64)
    block.state["sums"] = sums.astype(
        np.min_scalar_type(-1 - np.abs(sums).max(initial=0))
    )
    block.state["terms"] = block.degrees + np.bincount(
        feature_vertices, minlength=len(sums)
    )


def relay(block: Block) -> Iterator[Arrays]:
    """Send each peer block the vectors it needs, pre-aggregated for high-degree receivers."""
    _sum_received_vectors(block)
    sums = block.state["sums"]
    terms = block.state["terms"]
    damped = _normalize_and_damp(sums, terms)
    for peer, (remote_idx, local_idx) in enumerate(block.inbound()):
        if peer == block.number:
            remote_idx = remote_idx[:0]
            local_idx = local_idx[:0]
        is_preaggregated = _select_preaggregated_edges(local_idx, remote_idx, sums)
        receivers, inverse = np.unique(
            remote_idx[is_preaggregated], return_inverse=True
        )
        totals = np.zeros((len(receivers), DIMENSIONS))
        _scatter_add(totals, inverse, damped, local_idx[is_preaggregated])
        senders = np.unique(local_idx[~is_preaggregated])
        yield {"sums": sums[senders], "terms": terms[senders], "totals": totals}


def finish(block: Block) -> None:
    _sum_received_vectors(block)
    block.state["embedding"] = _l2_normalize(block.state["sums"]).astype(np.float32)


def _sum_received_vectors(block: Block) -> None:
    """Set each vertex's sum to its own vector plus its neighbours', if messages were received."""
    local_vectors = _normalize_and_damp(block.state["sums"], block.state["terms"])
    sums = local_vectors.copy()
    for peer, (message, (remote_idx, local_idx)) in enumerate(
        zip(block.mail(), block.inbound(), strict=False)
    ):
        if peer == block.number:
            _scatter_add(sums, local_idx, local_vectors, block.routes[peer][remote_idx])
            block.state |= {"sums": sums, "terms": block.degrees + 1}
            continue
        is_preaggregated = _select_preaggregated_edges(
            remote_idx, local_idx, message["sums"]
        )
        sums[np.unique(local_idx[is_preaggregated])] += message["totals"]
        inverse = np.unique(remote_idx[~is_preaggregated], return_inverse=True)[1]
        _scatter_add(
            sums,
            local_idx[~is_preaggregated],
            _normalize_and_damp(message["sums"], message["terms"]),
            inverse,
        )


def _select_preaggregated_edges(
    senders: np.ndarray, receivers: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return a mask of the cross-block edges to sum before sending, identical on both blocks."""
    cost_ratio = _PREAGGREGATION_THRESHOLD if sums.dtype.kind == "i" else 1
    return (
        np.bincount(receivers)[receivers] > cost_ratio * np.bincount(senders)[senders]
    )


def _scatter_add(
    sums: np.ndarray,
    target_idx: np.ndarray,
    vectors: np.ndarray,
    source_idx: np.ndarray,
) -> None:
    """Add `vectors[source_idx[i]]` to `sums[target_idx[i]]` in place for every `i`."""
    order = np.argsort(target_idx, kind="stable")
    for offset in range(0, len(order), _ROW_BATCH_SIZE):
        batch = order[offset : offset + _ROW_BATCH_SIZE]
        starts = find_run_starts(target_idx[batch])
        sums[target_idx[batch[starts]]] += np.add.reduceat(
            vectors[source_idx[batch]], starts
        )


def _l2_normalize(sums: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Zero rows have no direction and map to the uniform unit vector."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(
        sums, norms, np.full(sums.shape, DIMENSIONS**-0.5), where=norms > 0
    )


def _normalize_and_damp(sums: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return _l2_normalize(sums) / np.sqrt(terms)[:, None]
