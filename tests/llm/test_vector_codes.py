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
from vouchline.llm.grid_cells import CellCache
from vouchline.llm.queries import quantize_embeddings
from vouchline.llm.vector_codes import compress, decompress, train_codebooks

COMPONENT_STRATEGY = st.integers(-12, 12) | st.integers(-(2**26), 2**26)


def reference_report(rows: list[dict]) -> list[tuple]:
    subspaces = [
        [whole(row["embedding"][start : start + 4], 256) for row in rows]
        for start in range(0, 64, 4)
    ]
    codebooks = [run_lloyd_iterations(points, points[:64], 2) for points in subspaces]
    assignments_by_subspace = (
        [nearest(point, codebook) for point in points]
        for points, codebook in zip(subspaces, codebooks, strict=True)
    )
    assignments_by_row = [
        list(zip(*assignments, strict=True))
        for assignments in zip(*assignments_by_subspace, strict=True)
    ]
    error_by_label = Counter()
    digest = sha256(
        *(
            component
            for codebook in codebooks
            for centroid in codebook
            for component in centroid
        )
    )
    for row, (errors, _) in zip(rows, assignments_by_row, strict=True):
        error_by_label[row["label"]] += sum(errors)
    return [
        (
            row["vec_id"],
            bytes(code).hex(),
            sum(errors),
            error_by_label[row["label"]],
            digest,
        )
        for row, (errors, code) in zip(rows, assignments_by_row, strict=True)
    ]


@settings(max_examples=300, deadline=None)
@given(
    arrays(np.int64, (50, 2), elements=COMPONENT_STRATEGY),
    st.integers(1, 12),
    st.sampled_from([1, 10]),
)
def test_cell_cache_matches_brute_force_despite_hash_collisions(
    points, n_centroids, slot_bits
):
    cache = CellCache(points[:n_centroids], slot_bits)
    for batch in (points[:30], points, points[::-1] + 1):
        expected = [
            nearest(point, points[:n_centroids].tolist())[::-1]
            for point in batch.tolist()
        ]
        assert list(zip(*cache.nearest(batch), strict=True)) == expected


def test_cell_cache_prunes_most_candidates_and_has_low_miss_rate():
    points = np.random.default_rng(0).normal(0, 32, (200_000, 4)).astype(np.int64)
    cache = CellCache(points[:64])
    n_candidates = sum(cache.candidates(batch).sum() for batch in np.split(points, 100))
    assert n_candidates < 0.2 * 64 * len(points)
    assert cache.misses < 0.2 * len(points)


@pytest.mark.parametrize("count", [0, 5, 300])
def test_report_matches_brute_force_with_duplicates_null_labels_and_invalid_vectors(
    spark, data_dir, tmp_path, count
):
    rows = read_corpus_rows(data_dir / "sf0.01", "embeddings")[:count]
    for row in rows[::3]:
        row.update(embedding=rows[0]["embedding"], label=None)
    invalid_rows = [
        {"vec_id": -index, "embedding": vector}
        for index, vector in enumerate(make_invalid_vectors(64), 1)
    ]
    report = quantize_embeddings(
        spark, write_corpus(tmp_path, "embeddings", rows[::-1] + invalid_rows)
    )
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_rows(report) == reference_report(rows)


def test_reconstruction_error_matches_reported_error(spark):
    vectors = (np.random.default_rng(0).integers(-99, 99, (200, 6)) / 256).tolist()
    ids = [*range(198), 7, None]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*vectors, [0.5] * 3], [*ids, -1]),
        "code",
        "point",
        "key",
        "length",
    )
    codebooks = train_codebooks(embeddings_df, parts=3, entries=16, iterations=1)
    codes_df = compress(embeddings_df, codebooks)
    assert codes_df.columns == [*embeddings_df.columns, "error"]
    restored_rows = collect_rows(
        decompress(codes_df, codebooks), "vec_id", "embedding", "restored", "error"
    )
    assert [row[:2] for row in restored_rows] == sort_rows(
        zip(ids, vectors, strict=True)
    )
    assert all(
        np.square(256 * np.subtract(original, restored)).sum() == error
        for _, original, restored, error in restored_rows
    )

    invalid_codes_df = spark.sql(
        "SELECT explode(array(NULL, X'', X'0000', X'0000FF')) AS code"
    )
    assert (
        collect_rows(decompress(invalid_codes_df, codebooks), "restored")
        == [(None,)] * 4
    )


def test_compress_returns_no_rows_for_empty_codebooks_and_avoids_shuffle(
    spark, data_dir
):
    embeddings_df = spark.read.parquet(str(data_dir / "sf0.01" / "embeddings.parquet"))
    assert (
        collect_rows(
            compress(
                embeddings_df,
                train_codebooks(embeddings(spark, []), parts=64, iterations=1),
            )
        )
        == []
    )
    assert "Exchange" not in get_physical_plan(
        compress(embeddings_df, train_codebooks(embeddings_df, parts=16, iterations=0))
    )
