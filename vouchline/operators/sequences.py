"""Ordered per-key computations that avoid sorting all of a key's rows in a single task.

A window partitioned by driver would send every trip of a shared fleet account to one task. These operators split each
key's rows into blocks, process the blocks in parallel, and run the per-key window over one summary row per block.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import interval_literal, seconds_between, time_slot
from vouchline.operators.relational import (
    Keys,
    Order,
    key_list,
    sort_order,
    top_per_key,
)

TIME_BLOCK = timedelta(minutes=10)
HASH_BLOCK_BITS = 14


def time_block(time_col: Column | str) -> Column:
    """Return a block ID for rows ordered by time. The block count is bounded by the time range, not the row count."""
    return time_slot(time_col, TIME_BLOCK)


def hash_block(hash_col: Column | str) -> Column:
    """Return a uniformly distributed block ID for rows ordered by a 64-bit hash."""
    return F.shiftright(hash_col, 64 - HASH_BLOCK_BITS)


def running_sums(
    df: DataFrame, keys: Keys, order_by: Order, block: Column, **values: Column | str
) -> DataFrame:
    """Add a per-key running sum, including the current row, under each name in ``values``.

    ``block`` must be non-decreasing when sorted by ``order_by``. Neither ``block`` nor the keys may be null.
    """
    return _prefix_scan(
        df, keys, order_by, block, values, F.sum, lambda acc, x: F.zeroifnull(acc) + x
    )


def running_maxima(
    df: DataFrame, keys: Keys, order_by: Order, block: Column, **values: Column | str
) -> DataFrame:
    """Add a per-key running maximum under each name in ``values``. See ``running_sums`` for the constraints."""
    return _prefix_scan(df, keys, order_by, block, values, F.max, F.greatest)


def number_rows(
    df: DataFrame, keys: Keys, order_by: Order, block: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. If ``keys`` is empty, rows are numbered globally."""
    return running_sums(df, keys, order_by, block, **{output_col: F.lit(1)})


def number_first_rows(
    df: DataFrame, keys: Keys, order_by: Order, block: Column, limit: int
) -> DataFrame:
    """Return the same rows as ``top_per_key``, but scale to limits beyond Spark's window group limit threshold."""
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_key(df, keys, order_by, limit)
    return number_rows(df, keys, order_by, block, "place").where(
        F.col("place") <= limit
    )


def _prefix_scan(
    df: DataFrame,
    keys: Keys,
    order_by: Order,
    block: Column,
    values: Mapping[str, Column | str],
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = key_list(keys)
    block_key = [*keys, "block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = (
        Window.partitionBy(*block_key)
        .orderBy(*sort_order(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_cols = {name: f"{name}_carried" for name in values}

    with_blocks = df.withColumn("block", block)
    carry_in = (
        with_blocks.groupBy(*block_key)
        .agg(
            *(
                aggregate(value).alias(carry_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                column: aggregate(column).over(preceding_blocks)
                for column in carry_cols.values()
            }
        )
    )
    totals = {
        name: merge(F.col(carry_cols[name]), aggregate(value).over(within_block))
        for name, value in values.items()
    }
    return (
        with_blocks.join(carry_in, block_key)
        .withColumns(totals)
        .drop("block", *carry_cols.values())
    )


def with_gaps(
    df: DataFrame, key: str, time_col: str, tiebreaker_col: str, block: Column
) -> DataFrame:
    """Add ``gap_before`` and ``gap_after``: seconds to the key's previous and next row, or null if there is none."""
    across_blocks = Window.partitionBy(key).orderBy("block")
    within_block = Window.partitionBy(key, "block").orderBy(time_col, tiebreaker_col)
    with_blocks = df.withColumn("block", block)
    boundaries = with_blocks.groupBy(key, "block").agg(
        F.lag(F.max(time_col)).over(across_blocks).alias("before_block"),
        F.lead(F.min(time_col)).over(across_blocks).alias("after_block"),
    )
    gaps = {
        "gap_before": seconds_between(
            F.coalesce(F.lag(time_col).over(within_block), "before_block"), time_col
        ),
        "gap_after": seconds_between(
            time_col, F.coalesce(F.lead(time_col).over(within_block), "after_block")
        ),
    }
    return (
        with_blocks.join(boundaries, [key, "block"])
        .withColumns(gaps)
        .drop("block", "before_block", "after_block")
    )


def aggregate_time_buckets(
    df: DataFrame, key: str, time_col: str, gap: timedelta, **values: Column
) -> DataFrame:
    """Compute ``first_<time_col>``, ``last_<time_col>`` and the sums of ``values`` per key and time bucket (``slot``).

    Buckets are ``gap`` wide, so all rows in a bucket belong to the same session and one row can represent them.
    """
    bounds = F.min(time_col).alias(f"first_{time_col}"), F.max(time_col).alias(
        f"last_{time_col}"
    )
    sums = (F.sum(value).alias(name) for name, value in values.items())
    return df.groupBy(key, time_slot(time_col, gap).alias("slot")).agg(*bounds, *sums)


def aggregate_sessions(
    df: DataFrame, key: str, time_col: str, gap: timedelta, **values: Column
) -> DataFrame:
    """Compute ``first_<time_col>``, ``last_<time_col>`` and the sums of ``values`` per key and session.

    A session continues as long as consecutive rows are at most ``gap`` apart.
    """
    start_col = f"first_{time_col}"
    end_col = f"last_{time_col}"
    return (
        aggregate_time_buckets(df, key, time_col, gap, **values)
        .withColumn("run_no", _session_number(key, start_col, end_col, gap))
        .groupBy(key, "run_no")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in values),
        )
        .drop("run_no")
    )


def sessionize(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add a per-key session number, ``run_no``. Intervals that overlap or are at most ``gap`` apart share a session."""
    bucketed = intervals.withColumn("slot", time_slot(start_col, gap))
    buckets = bucketed.groupBy(key, "slot").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    )
    sessions = buckets.select(
        key, "slot", _session_number(key, start_col, end_col, gap).alias("run_no")
    )
    return bucketed.join(sessions, [key, "slot"]).drop("slot")


def _session_number(key: str, start_col: str, end_col: str, gap: timedelta) -> Column:
    window = Window.partitionBy(key).orderBy("slot")
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.count_if(F.col(start_col) - max_previous_end > interval_literal(gap)).over(
        window
    )
