"""Compute a global ``lead`` over an integer key in one shuffle, wrapping around from the last row to the first.

An unpartitioned window would run as a single task. Instead, rows are range-partitioned by key, and the boundary rows
that start a range are replicated to the previous range, where they are flagged ``is_guest`` and sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchline.llm.columns import evaluate_once
from vouchline.sources.scratch import materialize

SAMPLES_PER_RANGE = 256
MAX_SAMPLES = 2**21
MIN_KEY = -(2**63)


def range_partition_with_overlap(df: DataFrame, key: str) -> DataFrame:
    """Range-partition ``df`` with replicated boundary rows, adding ``range_no`` and ``is_guest``.

    Drop the replicas (``is_guest``) after applying ``lead_in_range``. Each shuffle partition holds one range. Ranges
    have roughly equal row counts regardless of key distribution and are stable across task retries. Each row's range
    is found by binary search. Null keys sort first.
    """
    value = F.coalesce(F.col(key).cast("long"), F.lit(MIN_KEY))
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds_df = materialize(
        _compute_range_bounds(df.select(value.alias("key")), n_ranges)
    )
    strides = F.lit([2**bit for bit in range(n_ranges.bit_length(), -1, -1)])

    def assign_ranges(bounds: Column) -> Column:
        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(bounds, index + stride) <= value, index + stride
            ).otherwise(index)

        range_no = F.aggregate(strides, F.lit(0), search_step)
        primary = F.struct(range_no.alias("range_no"), F.lit(False).alias("is_guest"))
        replica = F.struct(
            F.pmod(range_no - 1, F.size(bounds)).alias("range_no"),
            F.lit(True).alias("is_guest"),
        )
        return F.when(
            F.get(bounds, range_no) == value, F.array(primary, replica)
        ).otherwise(F.array(primary))

    # Reference the bounds array only once, so it stays a single value per task instead of being copied into every row.
    assigned = df.withColumn("places", bounds_df.scalar()).withColumn(
        "places", evaluate_once(F.col("places"), assign_ranges)
    )
    return assigned.select(*df.columns, F.inline("places")).repartitionById(
        n_ranges, "range_no"
    )


def lead_in_range(column: str, order_by: Sequence[str]) -> Column:
    """Return the next row's value after ``range_partition_with_overlap``. ``order_by`` is the key plus tie-breakers."""
    return F.lead(column).over(
        Window.partitionBy("range_no").orderBy("is_guest", *order_by)
    )


def _compute_range_bounds(keys: DataFrame, n_ranges: int) -> DataFrame:
    """Return one row of up to ``n_ranges`` ascending keys: the minimum and the quantiles of a bounded hash sample."""
    min_key, count = keys.agg(F.min("key"), F.count("*")).first()
    sample_modulus = count // min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES) + 1
    sample = keys.where(
        (F.col("key") == min_key)
        | (F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0)
    )
    quantiles = f"transform(sequence(0L, {n_ranges - 1}L), number -> get(keys, int(number * size(keys) DIV {n_ranges})))"
    sorted_keys = sample.agg(F.sort_array(F.collect_set("key")).alias("keys"))
    return sorted_keys.selectExpr(f"array_distinct({quantiles}) AS starts")
