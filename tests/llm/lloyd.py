"""Brute-force, pure-Python reference implementation of Lloyd's algorithm for clustering and compression tests."""

import hashlib
import math


def whole(vector: list[float], scale: int) -> list[int]:
    return [math.floor(scale * component) for component in vector]


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True))
        for centroid in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def run_lloyd_iterations(
    points: list[list[int]], centroids: list[list[int]], iterations: int
) -> list[list[int]]:
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        means = (
            [sum(column) // len(cluster) for column in zip(*cluster, strict=True)]
            for cluster in clusters
        )
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return centroids


def sha256(*values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
