from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.lloyd import run_lloyd_iterations, nearest, sha256, whole
from tests.llm.support import (
    embeddings,
    get_physical_plan,
    read_corpus_rows,
    make_invalid_vectors,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_rows
from vouchline.llm.clustering import cluster_vectors
from vouchline.llm.queries import embedding_clusters
from vouchline.llm.simplex import (
    Simplex,
    candidate_centroid_mask,
    squared_distance_bounds,
)
from vouchline.llm.vectors import squared_norms


@settings(max_examples=400, deadline=None)
@given(
    arrays(
        np.int64, (14, 5), elements=st.integers(-3, 3) | st.integers(-(2**26), 2**26)
    ),
    st.integers(1, 9),
)
def test_distance_bounds_hold_with_duplicate_or_collinear_pivots(points, n_pivots):
    apexes = Simplex.spanned_by(points[:n_pivots]).apexes(points)
    lower, upper = squared_distance_bounds(apexes, apexes)
    distances = squared_norms(points[:, None] - points)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_distance_bounds_prune_most_centroids_for_low_rank_data():
    rng = np.random.default_rng(0)
    points = (100 * rng.normal(size=(2_000, 8)) @ rng.normal(size=(8, 64))).astype(
        np.int64
    )
    points += rng.integers(-5, 6, points.shape)
    simplex = Simplex.spanned_by(points[:16])
    centroids = points[-100:]
    candidates = candidate_centroid_mask(
        simplex.apexes(points), simplex.apexes(centroids)
    )
    assert candidates[
        np.arange(len(points)),
        squared_norms(points[:, None] - centroids).argmin(axis=1),
    ].all()
    assert candidates.sum(axis=1).mean() < 2


def test_report_matches_brute_force_on_sample_vectors(spark, data_dir):
    points = {
        row["vec_id"]: whole(row["embedding"], 1024)
        for row in read_corpus_rows(data_dir / "sf0.01", "embeddings")
    }
    seed_ids = sorted(points, key=lambda vec_id: sha256(f"3:{vec_id}"))[:8]
    centroids = run_lloyd_iterations(
        list(points.values()), [points[vec_id] for vec_id in seed_ids], 10
    )
    assignments = {
        vec_id: nearest(point, centroids) for vec_id, point in points.items()
    }
    inertia = Counter()
    for distance, cluster in assignments.values():
        inertia[cluster] += distance
    report_df = embedding_clusters(spark, data_dir / "sf0.01").drop("n_compared")
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_rows(report_df) == [
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            sha256(*centroids[cluster]),
        )
        for vec_id, (distance, cluster) in assignments.items()
    ]


@pytest.mark.parametrize("pivots", [1, 16])
def test_handles_ties_duplicates_empty_clusters_and_invalid_vectors(spark, pivots):
    valid_vectors = [[0.0] * 3] * 60 + (
        np.random.default_rng(0).integers(-2, 3, (60, 3)) / 1024
    ).tolist()
    ids = [*range(118), 5, None]
    df = embeddings(spark, valid_vectors + make_invalid_vectors(3), ids + [0] * 7)
    df = with_conflicting_columns(df, "cluster", "point", "apex", "lot")
    clustering = cluster_vectors(
        df, dimensions=3, clusters=6, iterations=2, pivots=pivots
    )

    points = [whole(vector, 1024) for vector in valid_vectors]
    seeds = sorted(
        (vec_id is None, sha256(f"0:{vec_id}"), point)
        for vec_id, point in zip(ids, points, strict=True)
    )[:6]
    centroids = run_lloyd_iterations(points, [point for _, _, point in seeds], 2)
    assert clustering.centroids.tolist() == centroids
    expected = sort_rows(
        (vec_id, *nearest(point, centroids))
        for vec_id, point in zip(ids, points, strict=True)
    )
    assert collect_rows(clustering.members, "vec_id", "distance", "cluster") == expected
    assert clustering.members.columns == [*df.columns, "distance", "n_compared"]
    assert "Exchange" not in get_physical_plan(clustering.members)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_clusters_yields_singleton_clusters(spark, tmp_path, count):
    rows = [
        {"vec_id": vec_id, "embedding": [vec_id / 2] * 64} for vec_id in range(count)
    ]
    report_df = embedding_clusters(spark, write_corpus(tmp_path, "embeddings", rows))
    assert collect_rows(report_df, "cluster", "inertia") == [
        (cluster, 0) for cluster in range(count)
    ]


def test_rejects_out_of_range_components_and_oversized_broadcast(spark):
    with pytest.raises(Exception, match="a component exceeds"):
        cluster_vectors(embeddings(spark, [[1e30, 0.0]]), dimensions=2, clusters=1)
    with pytest.raises(ValueError, match="broadcastLimitBytes"):
        cluster_vectors(embeddings(spark, []), dimensions=1_000, clusters=10**6)
