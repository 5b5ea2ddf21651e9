"""Exact, deterministic k-means clustering of embeddings using Lloyd's algorithm.

Each vector is materialized once in fixed-point form, along with its apex (its projection over a simplex of pivots).
In each iteration, distance bounds from the apexes prune centroids that cannot be nearest, and exact distances are
computed only for the rest. An iteration is a single scan that returns per-centroid sums, so vectors are never
shuffled, regardless of cluster size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.llm import vectors
from vouchline.llm.simplex import Simplex, candidate_centroid_mask
from vouchline.llm.totals import sum_over_batches
from vouchline.llm.workers import make_batch_udf
from vouchline.operators.dimensions import require_broadcastable
from vouchline.sources.schemas import DOUBLE, INT, LONG, schema
from vouchline.sources.scratch import materialize

ASSIGNMENT_SCHEMA = schema(cluster=INT, distance=LONG, n_compared=INT)


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, one row per cluster, and ``members``, the input rows with their cluster assignments.

    ``members`` has ``cluster``, the squared ``distance`` to its centroid, and ``n_compared``, the number of candidate
    centroids left after pruning. Centroids and distances are in scaled fixed-point units.
    """

    centroids: np.ndarray
    members: DataFrame


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    clusters: int,
    iterations: int = 10,
    pivots: int = 16,
    scale: int = 1024,
    seed: int = 0,
    vector: str = "embedding",
    key: str = "vec_id",
) -> Clustering:
    """Cluster the rows whose vector has ``dimensions`` finite components, each quantized to floor(``scale`` * x).

    Rows are ordered by the SHA-256 of ``<seed>:<key>``, null keys last, and the first ones become the initial centroids
    and the pivots. Each iteration assigns every point to its nearest centroid, breaking ties by lowest index, and sets
    each non-empty cluster's centroid to the floor of its mean. The pivot count affects performance, never the result.

    Null and other invalid vectors are dropped, and rows are not deduplicated. The cluster count is capped at the row
    count, so empty input gives no clusters. Existing output columns are overwritten.
    """
    if min(dimensions, clusters, pivots) < 1:
        raise ValueError("dimensions, clusters and pivots must be positive")
    require_broadcastable(
        df.sparkSession,
        8 * dimensions * (clusters + pivots),
        "the centroids and pivots",
    )
    points = df.where(
        vectors.is_finite(vector) & (F.size(vector) == dimensions)
    ).select(
        F.struct("*").alias("row"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256).alias(
            "lot"
        ),
        vectors.to_fixed_point(vector, scale, dimensions).alias("point"),
    )
    initial_points = vectors.collect_first_points(
        points, ["lot"], max(clusters, pivots), dimensions
    )
    centroids = initial_points[:clusters]
    simplex = Simplex.spanned_by(initial_points[:pivots])
    apex_udf = make_batch_udf(df, ArrayType(DOUBLE), partial(_compute_apexes, simplex))
    projected = materialize(
        points.select("row", "point", apex_udf("point").alias("apex"))
    )

    for _ in range(iterations):
        shape = (len(centroids), dimensions + 1)
        accumulate = partial(_accumulate_cluster_totals, simplex, centroids)
        new_centroids = vectors.update_centroids(
            centroids, sum_over_batches(projected.drop("row"), shape, accumulate)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    assignment = make_batch_udf(
        df, ASSIGNMENT_SCHEMA, partial(_assign_clusters, simplex, centroids)
    )(F.struct("point", "apex"))
    member = F.col("row")
    for name in ASSIGNMENT_SCHEMA.names:
        member = member.withField(name, assignment[name])
    return Clustering(centroids, projected.select(member.alias("row")).select("row.*"))


def _compute_apexes(simplex: Simplex, points: pa.ListArray) -> pa.ListArray:
    return vectors.to_list_array(
        simplex.apexes(vectors.to_matrix(points, simplex.pivots.shape[1]))
    )


def _assign_clusters(
    simplex: Simplex, centroids: np.ndarray, batch: pa.StructArray
) -> pa.StructArray:
    points = vectors.to_matrix(batch.field("point"), centroids.shape[1])
    candidates = candidate_centroid_mask(
        vectors.to_matrix(batch.field("apex"), len(simplex.pivots)),
        simplex.apexes(centroids),
    )
    nearest, distances = vectors.find_nearest_centroids(points, centroids, candidates)
    columns = (
        nearest.astype(np.int32),
        distances,
        candidates.sum(axis=1, dtype=np.int32),
    )
    return pa.StructArray.from_arrays(columns, ASSIGNMENT_SCHEMA.names)


def _accumulate_cluster_totals(
    simplex: Simplex, centroids: np.ndarray, batch: pa.RecordBatch, totals: np.ndarray
) -> None:
    nearest = (
        _assign_clusters(simplex, centroids, batch.to_struct_array())
        .field("cluster")
        .to_numpy()
    )
    vectors.accumulate_cluster_sums(
        totals, vectors.to_matrix(batch["point"], centroids.shape[1]), nearest
    )
