"""Deterministic k-means whose result is independent of row order and partitioning.

Initial centres are sampled from the rows with the lowest hashes, and all sums are over integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, rint, transform, xxhash64

from tripleloom.sources.scratch import stage

# Components are quantized to integers so that distances are exact in floating point.
_QUANTIZATION_SCALE = 1 << 10
_CANDIDATES_PER_CENTRE = 50
_TRIALS_PER_CENTRE = 8


def k_means(
    vectors: DataFrame, names: DataFrame, k: int, tolerance: float = 1e-4
) -> DataFrame:
    """Cluster (id, vector) rows and return (id, cluster).

    Vector components must be in [-1, 1], and `names` must hold a unique (id, name) for each row.
    Iteration stops once the sum of squared distances improves by at most the relative `tolerance`.
    """
    points = stage(_prepare_points(vectors, names))
    sample = points.orderBy("draw", "id").limit(_CANDIDATES_PER_CENTRE * k).collect()
    if not sample:
        return points.select("id", lit(0).alias("cluster"))
    centres = _select_initial_centres(
        np.array([row.vector for row in sample], float), k
    )
    cost = float("inf")
    while True:
        sums = (
            _assign_to_centres(points, centres, summed=True)
            .groupBy("cluster", "column")
            .sum("sum")
        )
        stats = np.zeros((len(centres), centres.shape[1] + 2))
        for cluster, column, total in sums.collect():
            stats[cluster, column] = total
        sizes = stats[:, -2:-1]
        previous_cost = cost
        cost = stats[:, -1].sum()
        if previous_cost - cost <= tolerance * cost:
            return _assign_to_centres(points, centres, summed=False)
        centres = np.where(
            sizes > 0, np.rint(stats[:, :-2] / np.maximum(sizes, 1)), centres
        )


def _prepare_points(vectors: DataFrame, names: DataFrame) -> DataFrame:
    """Return (id, vector, draw), quantizing and hashing before the join to reduce shuffle size."""
    quantized = transform(
        "vector", lambda x: rint(x * _QUANTIZATION_SCALE).cast("smallint")
    ).alias("vector")
    name_hashes = names.select("id", xxhash64("name").alias("draw"))
    return vectors.select("id", quantized).join(name_hashes, "id")


def _select_initial_centres(candidates: np.ndarray, k: int) -> np.ndarray:
    """Select up to `k` distinct candidates using greedy k-means++."""
    rng = np.random.default_rng(0)
    selected = [0]
    min_distances = ((candidates - candidates[0]) ** 2).sum(axis=1)
    while len(selected) < k and min_distances.any():
        trials = rng.choice(
            len(candidates), _TRIALS_PER_CENTRE, p=min_distances / min_distances.sum()
        )
        trial_distances = np.minimum(
            min_distances, ((candidates - candidates[trials, None]) ** 2).sum(axis=2)
        )
        best = trial_distances.sum(axis=1).argmin()
        selected.append(trials[best])
        min_distances = trial_distances[best]
    return candidates[selected]


def _assign_to_centres(
    points: DataFrame, centres: np.ndarray, summed: bool
) -> DataFrame:
    """Assign each point to its nearest centre.

    If `summed` is true, return each cluster's partial sums of vector components, point counts and
    squared distances instead of the assignments.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["vector"].flatten().to_numpy()
            vectors = components.astype(float).reshape(-1, centres.shape[1])
            partial_distances = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
            clusters = partial_distances.argmin(axis=1).astype(np.int32)
            if not summed:
                yield pa.record_batch({"id": batch["id"], "cluster": clusters})
                continue
            distances = partial_distances.min(axis=1) + (vectors**2).sum(axis=1)
            terms = np.column_stack([vectors, np.ones(len(vectors)), distances])
            sums = (np.eye(len(centres))[clusters].T @ terms).astype(np.int64)
            rows, columns = np.nonzero(sums)
            yield pa.record_batch(
                {"cluster": rows, "column": columns, "sum": sums[rows, columns]}
            )

    schema = "cluster long, column long, sum long" if summed else "id long, cluster int"
    return points.mapInArrow(assign_batches, schema)
