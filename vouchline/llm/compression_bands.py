"""Fit the expected range of compression ratios for each text kind and length.

Texts are binned by length, and Spark computes each bin's exact quartiles. A bin's median and spread are then shrunk
towards an estimate pooled over nearby bins, which is in turn shrunk towards wide fixed bands, each weighted by sample
size. Limits therefore tighten gradually as the corpus grows, with no size threshold at which the rule changes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vouchline.operators.dimensions import (
    BYTES_PER_COLUMN,
    BYTES_PER_ROW,
    join_dimension,
)
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, LONG, schema

BINS_PER_DOUBLING = 2
# Enough bins to cover Spark's maximum string length.
BINS = np.arange(32 * BINS_PER_DOUBLING)
BIN_MIDPOINTS = BINS + 0.5
IQR_PER_STDDEV = 1.349
# Per bin of distance: the decay factor for a text's weight in the pooled fit, and the uncertainty added to its ratio.
WEIGHT_PER_BIN = 0.25
DRIFT_PER_BIN = 0.01
# Prior weight of the fixed bands, as a pseudo-count of texts.
FIXED_BANDS_WEIGHT = 1
# The compressor's choice of coding tables shifts the compressed size by tens of bytes, regardless of content.
CODING_SLACK_BYTES = 32
SEGMENT_SCHEMA = schema(
    kind=LONG,
    bin=LONG,
    **dict.fromkeys(
        (
            "lowest",
            "lowest_slope",
            "highest",
            "highest_slope",
            "chunk_lowest",
            "chunk_highest",
        ),
        DOUBLE,
    ),
)
# (length in bytes, min compression ratio, max compression ratio) for prose in any script.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.35, 1.00),
    (1024, 0.27, 0.76),
    (4096, 0.22, 0.68),
    (16384, 0.18, 0.62),
    (65536, 0.15, 0.58),
)


@dataclass(frozen=True, kw_only=True)
class BandRules:
    """Configuration for fitting compression ratio limits.

    Attributes:
        bands: ``(length, min ratio, max ratio)`` tuples sorted by length, interpolated linearly in log length.
            Fitted limits are clipped to these.
        chunk_bytes: Chunk size. The last chunk is aligned to the end of the text, so it may overlap the previous one.
        max_deviations: Half-width of a fitted band around the median, in standard deviations estimated from the IQR.
        min_deviation: Minimum standard deviation, as a fraction of the median.
        pooled_texts: Weight of the pooled fit relative to a bin's own texts, as a pseudo-count.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_deviations: float = 3.5
    min_deviation: float = 0.01
    pooled_texts: float = 10

    def band(self, length: float) -> tuple[float, float]:
        lengths, *limits = zip(*self.bands, strict=True)
        lower, upper = (
            float(np.interp(np.log(max(length, 1)), np.log(lengths), limit))
            for limit in limits
        )
        return lower, upper


def with_fitted_limits(texts: DataFrame, rules: BandRules) -> DataFrame:
    """Add the ``lowest`` and ``highest`` ratio for each text's length, plus ``chunk_lowest`` and ``chunk_highest``.

    ``texts`` must have ``kind``, ``family``, ``n_bytes`` and ``ratio``; a null ratio excludes the row from the fit.
    Each family counts once per bin, so a heavily duplicated text cannot dominate the fit for its length. Values are
    rounded to bound the memory needed for exact quartiles.
    """
    with_position = texts.withColumn(
        "place", BINS_PER_DOUBLING * F.log2(F.greatest("n_bytes", F.lit(2)))
    )
    point = F.struct(
        F.round("place", 2).alias("place"), F.round("ratio", 4).alias("ratio")
    )
    bin_stats = (
        with_position.groupBy("kind", F.floor("place").alias("bin"), "family")
        .agg(F.min(F.when(F.isnotnull("ratio"), point)).alias("point"))
        .groupBy("kind", "bin")
        .agg(
            F.count("point").alias("texts"),
            F.median("point.place").alias("place"),
            F.percentile("point.ratio", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
    )
    stats_by_kind = defaultdict(list)
    for row in bin_stats.collect():
        stats_by_kind[row.kind].append(row)
    segment_rows = [
        (kind, *segment)
        for kind, rows in stats_by_kind.items()
        for segment in _build_limit_segments(rows, rules)
    ]

    segments = create_local_df(texts.sparkSession, segment_rows, SEGMENT_SCHEMA)
    segments = segments.withColumn("segment", F.xxhash64("kind", "bin")).drop("kind")
    keyed_texts = with_position.withColumn(
        "segment", F.xxhash64("kind", F.floor(F.col("place") - 0.5))
    )
    size_bytes = len(segment_rows) * (
        BYTES_PER_ROW + BYTES_PER_COLUMN * len(SEGMENT_SCHEMA)
    )
    joined = join_dimension(
        keyed_texts,
        segments,
        "segment",
        F.xxhash64(F.to_json(F.struct("*"))),
        size_bytes,
    )
    limits = {
        name: F.expr(f"{name} + {name}_slope * (place - 0.5 - bin)")
        for name in ("lowest", "highest")
    }
    return joined.withColumns(limits).select(
        *texts.columns, *limits, "chunk_lowest", "chunk_highest"
    )


def _build_limit_segments(bin_stats: list[Row], rules: BandRules) -> Iterator[tuple]:
    """Yield linear segments that interpolate the limits between consecutive bin midpoints."""
    lower, upper = _fit_limits_with_shrinkage(bin_stats, rules)
    chunk_position = BINS_PER_DOUBLING * np.log2(rules.chunk_bytes)
    chunk_limits = [
        np.interp(chunk_position, BIN_MIDPOINTS, limit) for limit in (lower, upper)
    ]
    for segment in zip(
        BINS, lower, np.diff(lower), upper, np.diff(upper), strict=False
    ):
        yield *segment, *chunk_limits


def _fit_limits_with_shrinkage(
    bin_stats: list[Row], rules: BandRules
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each bin's lower and upper limit. Ratios are normalized by the fixed band's center so bins are comparable."""
    lengths = 2 ** (BIN_MIDPOINTS / BINS_PER_DOUBLING)
    floor, ceiling = np.transpose([rules.band(length) for length in lengths])
    center = (floor + ceiling) / 2
    counts, medians, stddevs = np.zeros((3, len(BINS)))
    for row in (row for row in bin_stats if row.texts):
        q1, medians[row.bin], q3 = np.divide(
            row.quartiles, np.interp(row.place, BIN_MIDPOINTS, center)
        )
        counts[row.bin], stddevs[row.bin] = row.texts, (q3 - q1) / IQR_PER_STDDEV

    bin_distances = np.abs(BINS[:, None] - BINS)
    weights = counts * WEIGHT_PER_BIN**bin_distances

    def pool_estimates(bin_values: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        total = (weights * bin_values).sum(axis=1) + FIXED_BANDS_WEIGHT * prior
        return total / (weights.sum(axis=1) + FIXED_BANDS_WEIGHT)

    pooled_median = pool_estimates(medians, 1.0)
    between_bin_stddev = np.hypot(
        medians - pooled_median[:, None], DRIFT_PER_BIN * bin_distances
    )
    pooled_stddev = pool_estimates(
        np.hypot(stddevs, between_bin_stddev),
        (ceiling / center - 1) / rules.max_deviations,
    )

    bin_weight = counts / (counts + rules.pooled_texts)
    median = bin_weight * medians + (1 - bin_weight) * pooled_median
    stddev = bin_weight * stddevs + (1 - bin_weight) * pooled_stddev
    half_width = rules.max_deviations * np.maximum(stddev, rules.min_deviation * median)
    half_width = np.maximum(half_width, CODING_SLACK_BYTES / (lengths * center))
    return np.maximum((median - half_width) * center, floor), np.minimum(
        (median + half_width) * center, ceiling
    )
