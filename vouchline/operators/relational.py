"""General-purpose DataFrame operators that tolerate key skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = str | Sequence[str]
Order = Sequence[Column | str]

COPIES_AT_ONCE = 10_000
ROWS_PER_TASK_SETTING = "spark.vouchline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000
MAX_TASKS = 2**17


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sort_order(order_by: Order) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions. Existing expressions are left unchanged."""
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def estimate_partition_count(table: DataFrame) -> int | None:
    """Return the partition count needed to bound the rows per task, or None if one partition per core is enough.

    AQE sizes tasks by compressed bytes, but narrow rows take about 40 times that space in sorts and hash tables.
    """
    spark = table.sparkSession
    num_partitions = math.ceil(
        table.count()
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        min(num_partitions, MAX_TASKS)
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def top_per_key(df: DataFrame, keys: Keys, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends few rows to its task.
    """
    window = Window.partitionBy(*key_list(keys)).orderBy(*sort_order(order_by))
    return df.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= limit
    )


def first_per_key(df: DataFrame, keys: Keys, order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, to a ``table`` that was grouped by the same keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. A plain join would reuse the
    aggregation's partitioning and send the hot key to a single task. Null-safe equality hashes the keys
    differently, which forces a new shuffle on both sides. Null keys still never match.
    """
    key_aliases = {key: f"{key}_looked_up" for key in key_list(keys)}
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
    if how in ("inner", "left_semi"):
        df = df.where(keys_not_null)
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        table.where(keys_not_null).withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def flag_members(
    df: DataFrame, members: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``members``."""
    member_keys = (
        members.select(key_list(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, member_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def exclude_existing_keys(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is in ``history``. If ``df`` is small, ``history`` is scanned but never shuffled."""
    existing_keys = history.select(key).join(df.select(key), key, "left_semi")
    return df.join(existing_keys.distinct(), key, "left_anti")


def build_range_predicate(
    keys_df: DataFrame, column: str, bounds: Sequence | None = None
) -> Column:
    """Build a predicate restricting ``column`` to its min/max range in ``keys_df``.

    The bounds are collected eagerly because Parquet data skipping only works with literals. When keys increase over
    time, as warehouse keys do, a lookup of a recent batch skips all older history. Callers that computed ``bounds``
    while writing ``keys_df`` can pass them to avoid the scan.
    """
    return F.col(column).between(
        *(bounds or keys_df.agg(F.min(column), F.max(column)).first())
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``. Rows with large counts are expanded across multiple tasks."""
    offset_col = unique_column_name(df, "done")
    count = F.col(count_col)
    single_batch = df.where(count.between(1, COPIES_AT_ONCE)).withColumn(
        offset_col, F.lit(0)
    )
    offsets = F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_AT_ONCE)))
    multi_batch = (
        df.where(count > COPIES_AT_ONCE)
        .withColumn(offset_col, offsets)
        .repartition(*df.columns, offset_col)
    )
    copies = F.array_repeat(
        F.lit(0), F.least(count - F.col(offset_col), F.lit(COPIES_AT_ONCE)).cast("int")
    )
    return (
        single_batch.union(multi_batch)
        .withColumn(offset_col, F.explode(copies))
        .drop(offset_col)
    )


def union_all(*tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
