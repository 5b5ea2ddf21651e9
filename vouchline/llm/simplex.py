"""Bounds on Euclidean distances using the n-simplex projection of Connor, Vadicamo and Rabitti (2017).

The pairwise distances of n pivots define a base simplex in n - 1 dimensions, and a point's distances to the pivots
define an *apex* above it. The distance between two apexes is a lower bound on the distance between their points;
reflecting one apex across the base gives an upper bound. Apexes have n coordinates regardless of the input dimension.
"""

from dataclasses import dataclass

import numpy as np

from vouchline.llm.vectors import squared_norms

# Up to this condition number, a squared bound's rounding error relative to the squared norms is far below the tolerance.
MAX_CONDITION_NUMBER = 300
BOUND_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Simplex:
    """Integer ``pivots`` and the triangular matrix of their ``vertices``, excluding the first vertex (the origin)."""

    pivots: np.ndarray
    vertices: np.ndarray

    @classmethod
    def spanned_by(cls, points: np.ndarray) -> "Simplex":
        """Build a simplex by adding points as pivots in order, skipping any that would make it ill-conditioned."""
        simplex = cls(points[:1], np.zeros((0, 0)))
        for point in points[1:, None]:
            vertices = np.vstack(
                [np.pad(simplex.vertices, [(0, 0), (0, 1)]), simplex.apexes(point)]
            )
            if np.linalg.cond(vertices) <= MAX_CONDITION_NUMBER:
                simplex = cls(np.vstack([simplex.pivots, point]), vertices)
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project each point to its apex using only its exact pivot distances. The last coordinate is the altitude."""
        distances = np.column_stack(
            [squared_norms(points - pivot) for pivot in self.pivots]
        )
        dot_products = (
            distances[:, :1]
            + squared_norms(self.pivots[1:] - self.pivots[0])
            - distances[:, 1:]
        ) / 2
        base_coords = np.linalg.solve(self.vertices, dot_products.T).T
        return np.column_stack(
            [
                base_coords,
                np.sqrt(np.maximum(distances[:, 0] - squared_norms(base_coords), 0)),
            ]
        )


def squared_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the original squared distance for each pair of left and right apexes."""
    squared_norm_sums = squared_norms(left)[:, None] + squared_norms(right)
    midpoint = squared_norm_sums - 2 * left[:, :-1] @ right[:, :-1].T
    margin = 2 * left[:, -1:] * right[:, -1] + BOUND_TOLERANCE * squared_norm_sums
    return midpoint - margin, midpoint + margin


def candidate_centroid_mask(
    point_apexes: np.ndarray, centroid_apexes: np.ndarray
) -> np.ndarray:
    """Return a mask of the centroids that the distance bounds cannot rule out as nearest to each point."""
    lower, upper = squared_distance_bounds(point_apexes, centroid_apexes)
    return lower <= upper.min(axis=1, keepdims=True)
