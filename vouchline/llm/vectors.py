"""Shared helpers for clustering and compression: embeddings as integer vectors (*points*), and exact distances.

Integer arithmetic makes sums and comparisons independent of the machine, partitioning and row order.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.relational import Order, sort_order

MAX_DISTANCE = np.iinfo(np.int64).max


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN components."""
    return F.forall(vector, lambda component: F.abs(component) < math.inf).eqNullSafe(
        True
    )


def to_fixed_point(vector: Column | str, scale: int, dimensions: int) -> Column:
    """Convert each component x to floor(``scale`` * x). Raise an error if a distance could overflow 64 bits."""
    max_component = math.isqrt(MAX_DISTANCE // (16 * dimensions))
    overflow_error = F.raise_error(
        f"a component exceeds {max_component / scale:.0f}; normalize the vectors or lower the scale"
    )

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) <= max_component, F.floor(scaled)).otherwise(
            overflow_error
        )

    return F.transform(vector, quantize)


def collect_first_points(
    points: DataFrame, order: Order, count: int, dimensions: int
) -> np.ndarray:
    """Collect ``point`` from the first ``count`` rows in ``order``, with nulls last and ties broken by ``point``."""
    rows = (
        points.sort(*sort_order([*order, "point"]))
        .limit(count)
        .select("point")
        .collect()
    )
    return np.array([row.point for row in rows], np.int64).reshape(-1, dimensions)


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest candidate centroid. Ties go to the lowest index."""
    distances = np.full(candidate_mask.shape, MAX_DISTANCE)
    for centroid_index, centroid in enumerate(centroids):
        (point_indices,) = candidate_mask[:, centroid_index].nonzero()
        distances[point_indices, centroid_index] = squared_norms(
            points[point_indices] - centroid
        )
    return distances.argmin(axis=1), distances.min(axis=1)


def accumulate_cluster_sums(
    totals: np.ndarray, points: np.ndarray, assignments: np.ndarray
) -> None:
    """Add each point to its assigned cluster's row of ``totals`` in place. The last column holds the point count."""
    np.add.at(
        totals, assignments, np.column_stack([points, np.ones(len(points), np.int64)])
    )


def update_centroids(centroids: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floor of its cluster's mean. Empty clusters keep their previous centroid."""
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def digest(components: np.ndarray) -> str:
    """Return the SHA-256 of the comma-separated decimal components, for comparing results across runs."""
    return hashlib.sha256(
        ",".join(map(str, components.ravel().tolist())).encode()
    ).hexdigest()
