"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tripleloom.algorithms.blocks import Arrays, Block, Blocks, compute_list_offsets

_STEPS_PER_STAGE = 8


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (id, core) per vertex. `edges` must include both directions of each edge.

    Each vertex's estimate starts at its degree and is lowered to the h-index of its neighbours'
    estimates until convergence. Only the estimates are sent, and they are small integers, so a
    step usually shuffles less than one byte per edge.
    """
    with Blocks(edges.select("src", "dst"), symmetric=True) as blocks:
        state = blocks.advance(blocks.blank(), _init_core_numbers, measures=["changed"])
        while state.measured["changed"]:
            previous = state
            state = blocks.advance(
                previous.rows,
                *[_update_core_numbers] * _STEPS_PER_STAGE,
                measures=["changed"]
            )
            previous.discard()
        return blocks.unpack(state, "id BIGINT, core BIGINT")


def _init_core_numbers(block: Block) -> Iterator[Arrays]:
    block.measures["changed"] = len(block.ids)
    return _send_core_numbers(
        block, np.bincount(block.receivers, minlength=len(block.ids))
    )


def _update_core_numbers(block: Block) -> Iterator[Arrays]:
    """Lower each estimate to the h-index of the neighbours' estimates, using a histogram."""
    core, (neighbour_cores,) = block.state["core"].astype(np.int64), block.heard("core")
    # Each vertex has one histogram bin per level, from its current estimate down to 0.
    offsets = compute_list_offsets(core + 1)
    bins = offsets[block.receivers] + np.maximum(
        core[block.receivers] - neighbour_cores, 0
    )
    cumulative_counts = compute_list_offsets(np.bincount(bins, minlength=offsets[-1]))
    num_at_or_above = cumulative_counts[1:] - np.repeat(
        cumulative_counts[offsets[:-1]], core + 1
    )
    levels = np.repeat(offsets[1:] - 1, core + 1) - np.arange(offsets[-1])
    decrements = np.diff(compute_list_offsets(num_at_or_above < levels)[offsets])
    block.measures["changed"] = np.count_nonzero(decrements)
    return _send_core_numbers(block, core - decrements)


def _send_core_numbers(block: Block, core: np.ndarray) -> Iterator[Arrays]:
    block.state = {"core": core.astype(np.min_scalar_type(core.max(initial=0)))}
    return block.tell(**block.state)
