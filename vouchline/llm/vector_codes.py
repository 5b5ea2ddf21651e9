"""Compress embeddings to one byte per subvector using product quantization with exact, deterministic arithmetic.

Each vector is split into equal-length subvectors, and each subspace has a codebook trained on all vectors with Lloyd's
algorithm. An iteration is a single scan that returns per-centroid sums, so vectors are never shuffled. Within a task,
nearest-centroid search uses a cache of grid cells.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from vouchline.llm import vectors
from vouchline.llm.grid_cells import CellCache
from vouchline.llm.totals import sum_over_batches
from vouchline.llm.workers import TaskLocal, make_batch_udf, make_scalar_udf
from vouchline.operators.dimensions import require_broadcastable
from vouchline.sources.schemas import DOUBLE, LONG, schema

MAX_CODEBOOK_SIZE = 256
CODES_SCHEMA = schema(code=BinaryType(), error=LONG)


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks for vectors converted to fixed point as floor(``scale`` * x).

    ``entries`` holds the integer centroids, indexed by subspace, centroid and component.
    """

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        parts, _, width = self.entries.shape
        return parts * width


def train_codebooks(
    df: DataFrame,
    parts: int,
    entries: int = MAX_CODEBOOK_SIZE,
    iterations: int = 10,
    scale: int = 256,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> Codebooks:
    """Train codebooks on all finite vectors of the most common length divisible by ``parts`` (the shortest on a tie).

    Centroids are initialized from the rows with the smallest keys, nulls last. Each iteration assigns every subvector
    to its nearest centroid (the lowest index on a tie) and updates each non-empty cluster's centroid to the floor of
    its mean. Duplicate rows all count. Codebook size is capped at the row count, so empty input yields empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"there must be a part, and a codebook has 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    length_counts = (
        df.where(vectors.is_finite(vector_col))
        .groupBy(F.size(vector_col).alias("length"))
        .count()
    )
    most_common = (
        length_counts.where(f"length > 0 AND length % {parts} = 0")
        .sort(F.desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else parts
    require_broadcastable(df.sparkSession, 8 * dimensions * entries, "the codebooks")

    point = vectors.to_fixed_point(vector_col, scale, dimensions).alias("point")
    points = df.where(_is_valid_vector(vector_col, dimensions)).select(
        F.col(key_col).alias("key"), point
    )
    seeds = vectors.collect_first_points(points, ["key"], entries, dimensions)
    books = seeds.reshape(-1, parts, dimensions // parts).swapaxes(0, 1)
    for _ in range(iterations):
        shape = (parts, len(seeds), dimensions // parts + 1)
        accumulate = partial(_accumulate_batch, books, _create_cell_caches(books))
        books = vectors.update_centroids(
            books, sum_over_batches(points.select("point"), shape, accumulate)
        )
    return Codebooks(books, scale)


def compress(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``code``, each subvector's nearest centroid index as one byte, and ``error``, the total squared distance.

    Rows are dropped if the vector is null, has a null or non-finite component, or does not match the codebooks'
    dimensions. All rows are dropped if the codebooks are empty. Existing columns with the same names are replaced.
    """
    books = codebooks.entries
    caches = _create_cell_caches(codebooks.entries)

    def encode(points: pa.ListArray) -> pa.StructArray:
        nearest, distances = zip(
            *map(CellCache.nearest, caches.value, _split_subvectors(points, books)),
            strict=True,
        )
        codes = pa.array(
            map(bytes, np.column_stack(nearest).astype(np.uint8)), pa.binary()
        )
        return pa.StructArray.from_arrays([codes, sum(distances)], CODES_SCHEMA.names)

    encoded = make_batch_udf(df, CODES_SCHEMA, encode)(
        vectors.to_fixed_point(vector_col, codebooks.scale, codebooks.dimensions)
    )
    valid_df = df.where(
        _is_valid_vector(vector_col, codebooks.dimensions) & F.lit(books.size > 0)
    )
    return valid_df.withColumns({name: encoded[name] for name in CODES_SCHEMA.names})


def decompress(
    df: DataFrame, codebooks: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Add or replace ``restored``, the reconstructed vector, or null if the code is invalid for these codebooks."""
    parts, entries, _ = codebooks.entries.shape

    def decode(code: bytes | None) -> np.ndarray | None:
        if code is None or len(code) != parts or max(code) >= entries:
            return None
        return codebooks.entries[range(parts), list(code)].ravel() / codebooks.scale

    return df.withColumn(
        "restored", make_scalar_udf(df, ArrayType(DOUBLE), lambda: decode)(code_col)
    )


def _is_valid_vector(vector_col: str, dimensions: int) -> Column:
    return vectors.is_finite(vector_col) & (F.size(vector_col) == dimensions)


def _create_cell_caches(books: np.ndarray) -> TaskLocal:
    return TaskLocal(lambda: [CellCache(centroids) for centroids in books])


def _split_subvectors(points: pa.ListArray, books: np.ndarray) -> list[np.ndarray]:
    parts, _, width = books.shape
    return np.hsplit(vectors.to_matrix(points, parts * width), parts)


def _accumulate_batch(
    books: np.ndarray, memos: TaskLocal, batch: pa.RecordBatch, totals: np.ndarray
) -> None:
    for cache, subvectors, subspace_totals in zip(
        memos.value, _split_subvectors(batch["point"], books), totals, strict=True
    ):
        vectors.accumulate_cluster_sums(
            subspace_totals, subvectors, cache.nearest(subvectors)[0]
        )
