"""Block-level steps that expand each vertex's neighbourhood by one hop.

Small neighbourhoods use a sparse representation: a list of their members' 32-bit hashes. Large
neighbourhoods use a dense representation: a HyperLogLog sketch, with an empty hash list.
"""

from collections.abc import Iterator

import numpy as np

from tripleloom.algorithms.blocks import (
    Arrays,
    Block,
    compute_xxh64,
    get_list_entries,
    compute_list_offsets,
    find_run_starts,
)

# A neighbourhood stays sparse while it fills at most this fraction of the registers.
_SPARSE_THRESHOLD_RATIO = 3 / 32
_SKETCH_BATCH_SIZE = 2048


def start_alone(block: Block, bits: int) -> Iterator[Arrays]:
    lengths = np.ones(len(block.ids), np.int64)
    block.state = {"reach_0": lengths}
    return _send_sketches(
        block, lengths, compute_xxh64(block.ids), np.empty((0, 1 << bits), np.uint8)
    )


def grow(block: Block, bits: int, hops: int, last: int) -> Iterator[Arrays] | None:
    """Merge the neighbourhoods each vertex received and estimate the resulting cardinality.

    A vertex receives its own neighbourhood through its self-loop.
    """
    num_vertices = len(block.ids)
    sketches = np.zeros((num_vertices, 1 << bits), np.uint8)
    is_dense = np.zeros(num_vertices, bool)
    hash_lists = []
    for message, (senders, receivers) in zip(
        block.mail(), block.inbound(), strict=True
    ):
        has_sketch = message["lengths"] == 0
        incoming = message["sketches"].reshape(-1, 1 << bits)
        from_dense = has_sketch[senders]
        _merge_registers(
            sketches,
            receivers[from_dense],
            incoming,
            (np.cumsum(has_sketch) - 1)[senders[from_dense]],
        )
        is_dense[receivers[from_dense]] = True

        offsets = compute_list_offsets(message["lengths"])
        hashes = message["hashes"]
        lengths, indices = get_list_entries(offsets, senders)
        ranks = (33 - bits - np.frexp(hashes >> bits)[1]).astype(np.uint8)
        register_offsets = np.repeat(receivers.astype(np.int64) << bits, lengths)
        np.maximum.at(
            sketches.ravel(),
            register_offsets + (hashes % (1 << bits))[indices],
            ranks[indices],
        )
        hash_lists.append((offsets, hashes))
    is_dense |= np.count_nonzero(sketches, axis=1) > _SPARSE_THRESHOLD_RATIO * (
        1 << bits
    )

    members = []
    for (offsets, hashes), (senders, receivers) in zip(
        hash_lists, block.inbound(), strict=True
    ):
        to_sparse = ~is_dense[receivers]
        lengths, indices = get_list_entries(offsets, senders[to_sparse])
        members.append(
            np.repeat(receivers[to_sparse].astype(np.int64) << 32, lengths)
            + hashes[indices]
        )
    members = np.sort(np.concatenate(members))
    members = members[find_run_starts(members)]
    lengths = np.bincount(members >> 32, minlength=num_vertices)
    sketches = sketches[is_dense]

    reach = lengths.copy()
    batches = np.array_split(sketches, len(sketches) // _SKETCH_BATCH_SIZE + 1)
    reach[is_dense] = np.rint(
        np.concatenate([_estimate_cardinalities(batch) for batch in batches])
    )
    block.state[f"reach_{hops}"] = np.maximum(reach, block.state[f"reach_{hops - 1}"])
    return None if hops == last else _send_sketches(block, lengths, members, sketches)


def _send_sketches(
    block: Block, lengths: np.ndarray, hashes: np.ndarray, sketches: np.ndarray
) -> Iterator[Arrays]:
    offsets = compute_list_offsets(lengths)
    sketch_indices = np.cumsum(lengths == 0) - 1
    hashes = hashes.astype(np.uint32)
    for route in block.routes:
        route_lengths, indices = get_list_entries(offsets, route)
        route_sketches = sketches[sketch_indices[route[route_lengths == 0]]]
        yield {
            "lengths": route_lengths,
            "hashes": hashes[indices],
            "sketches": route_sketches.ravel(),
        }


def _merge_registers(
    sketches: np.ndarray, receivers: np.ndarray, incoming: np.ndarray, rows: np.ndarray
) -> None:
    """Merge `incoming[rows]` into `sketches[receivers]` in place by register-wise maximum.

    `receivers` must be sorted ascending. Each pass merges one sketch per receiver.
    """
    cursors = find_run_starts(receivers)
    run_ends = np.append(cursors, len(receivers))[1:]
    while len(cursors):
        sketches[receivers[cursors]] = np.maximum(
            sketches[receivers[cursors]], incoming[rows[cursors]]
        )
        has_more = cursors + 1 < run_ends
        cursors = cursors[has_more] + 1
        run_ends = run_ends[has_more]


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate cardinalities with Ertl's estimator (2017), which needs no small-range correction."""
    num_registers = sketches.shape[1]
    zero_fraction = 1 - np.count_nonzero(sketches, axis=1) / num_registers
    zero_term = zero_fraction + sum(
        zero_fraction ** (2**k) * 2 ** (k - 1) for k in range(1, 24)
    )
    nonzero_term = np.append(0, 0.5 ** np.arange(1, 34))[sketches].sum(axis=1)
    return num_registers**2 / (
        2 * np.log(2) * (num_registers * zero_term + nonzero_term)
    )
