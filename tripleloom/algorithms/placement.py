"""Locality-aware partitioning that co-locates neighbours so most messages stay within a block.

A few rounds of label propagation find communities, and each community is assigned to one block.
The assignment affects only where the computation runs, never its result.
"""

from collections.abc import Iterator

import numpy as np

from tripleloom.algorithms.blocks import (
    Arrays,
    Block,
    Step,
    compute_xxh64,
    compute_list_offsets,
    find_run_starts,
)

_VOTING_ROUNDS = 7
_LABELS_PER_BLOCK = 1 << 14
_NO_VOTE = 0
# A vertex is a hub if its degree exceeds both _HUB_EDGES and _HUB_FACTOR times the median degree.
_HUB_EDGES, _HUB_FACTOR = 64, 8
# Limits the edges one block sends to any other, as a multiple of an even split across blocks.
_MAX_LOAD_FACTOR = 1.5


def build_placement_steps() -> list[Step]:
    """Build steps for a symmetric graph that set each vertex's `home` and send it with its `id`."""
    return [
        _init_random_labels,
        *[_update_labels] * (_VOTING_ROUNDS - 1),
        _assign_blocks,
    ]


def _get_hub_mask(block: Block) -> np.ndarray:
    median_degree = np.median(block.degrees) if len(block.ids) else 0
    return block.degrees > max(_HUB_EDGES, _HUB_FACTOR * median_degree)


def _init_random_labels(block: Block) -> Iterator[Arrays]:
    num_labels = len(block.routes) * _LABELS_PER_BLOCK
    return _send_labels(
        block,
        (compute_xxh64(block.ids, 1) % num_labels + 1).astype(
            np.min_scalar_type(num_labels)
        ),
    )


def _update_labels(block: Block) -> Iterator[Arrays]:
    return _send_labels(block, _get_most_frequent_labels(block))


def _send_labels(block: Block, labels: np.ndarray) -> Iterator[Arrays]:
    """Store and send labels. Hubs do not vote, as they would merge the graph into one community."""
    block.state["label"] = labels
    return block.tell(label=np.where(_get_hub_mask(block), _NO_VOTE, labels))


def _get_most_frequent_labels(block: Block) -> np.ndarray:
    """Return the most frequent label among each vertex and its neighbours, the smallest on ties."""
    current_labels, (received_labels,) = block.state.pop("label"), block.heard("label")
    stride = len(block.routes) * _LABELS_PER_BLOCK + 1
    is_valid_vote = (received_labels != _NO_VOTE) & ~_get_hub_mask(block)[
        block.receivers
    ]
    vertex_indices = np.concatenate(
        [np.arange(len(current_labels)), block.receivers[is_valid_vote]]
    )
    votes = np.sort(
        vertex_indices * stride
        + np.concatenate([current_labels, received_labels[is_valid_vote]]).astype(
            np.int64
        )
    )
    run_starts = find_run_starts(votes)
    vertex_indices, labels = np.divmod(votes[run_starts], stride)
    best_keys = np.zeros(len(current_labels), np.int64)
    np.minimum.at(
        best_keys,
        vertex_indices,
        labels - np.diff(run_starts, append=len(votes)) * stride,
    )
    return (best_keys % stride).astype(current_labels.dtype)


def _assign_blocks(block: Block) -> Iterator[Arrays]:
    """Assign vertices to blocks by label, leaving any overflow in the current block.

    Each block is a uniform sample of the graph, so it can detect an overloaded target locally.
    """
    num_blocks = len(block.routes)
    labels = _get_most_frequent_labels(block).astype(np.int64)
    assignments = labels % num_blocks
    loads = np.where(_get_hub_mask(block), 0, block.degrees + 1)
    order = np.lexsort((labels, assignments))
    cumulative_loads = compute_list_offsets(loads[order])[:-1]
    cumulative_loads -= cumulative_loads[
        np.searchsorted(assignments[order], assignments[order])
    ]
    overflow = order[cumulative_loads > _MAX_LOAD_FACTOR * loads.sum() / num_blocks]
    assignments[overflow] = block.number
    block.state["home"] = assignments.astype(np.int32)
    return block.tell(id=block.ids, home=block.state["home"])
