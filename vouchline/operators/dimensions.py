"""Join a very large fact table with skewed keys to a dimension table that grows with it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.relational import unique_column_name
from vouchline.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.vouchline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
BYTES_PER_ROW = 48
BYTES_PER_COLUMN = 16
BYTES_PER_BITMAP_WORD = 40

HOT_KEY_THRESHOLD = 0.001
SAMPLE_FRACTION = 0.01
SALTS_PER_CORE = 16


class KeyStatistics:
    """Hot keys of a large table, sampled lazily and cached for later joins.

    They can also be used to join a subset of the table. Skew specific to that subset is left to adaptive execution.
    """

    def __init__(self, open_table: Callable[[], DataFrame]):
        self._open_table = open_table
        self._hot: dict[str, list] = {}

    def hot_keys(self, key: str) -> list:
        if key not in self._hot:
            self._hot[key] = hot_keys(self._open_table(), key)
        return self._hot[key]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread: Column,
    max_dimension_bytes: int,
    selective: bool = False,
    statistics: KeyStatistics | None = None,
) -> DataFrame:
    """Inner join on ``key``, broadcasting the dimension if it is small enough and using ``salted_join`` otherwise.

    ``max_dimension_bytes`` is a cheap upper bound; the dimension is measured only if that exceeds the broadcast limit.
    A ``selective`` dimension has integer keys and matches few facts, so the facts are prefiltered before the shuffle.
    """
    limit = broadcast_limit(facts.sparkSession)
    if max_dimension_bytes <= limit or estimate_broadcast_bytes(dimension) <= limit:
        return facts.join(F.broadcast(dimension), key)
    candidate_facts = bitmap_prefilter(facts, dimension, key) if selective else facts
    return salted_join(candidate_facts, dimension, key, spread, statistics)


def bitmap_prefilter(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the facts whose integer ``key`` is set in a broadcast bitmap of the dimension's keys.

    The bitmap wraps around to stay within the broadcast limit, which can only cause false positives. At the default
    limit, wrapping starts above a hundred million consecutive keys.
    """
    num_words = max(1, broadcast_limit(facts.sparkSession) // BYTES_PER_BITMAP_WORD)
    word_index = f"pmod({key} >> 6, {num_words})"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    bitmap = dimension.groupBy(F.expr(f"{word_index} AS bitmap_word_no")).agg(
        F.expr(f"bit_or({bit_mask}) AS bitmap_word")
    )
    is_set = F.expr(f"bitmap_word_no = {word_index} AND bitmap_word & {bit_mask} != 0")
    return facts.join(F.broadcast(materialize(bitmap)), is_set, "left_semi")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def require_broadcastable(spark: SparkSession, size: int, what: str) -> None:
    """Raise if ``size`` bytes exceeds the broadcast limit. Use for data every task needs in full, such as a model."""
    if size > broadcast_limit(spark):
        raise ValueError(
            f"{what} take {size} bytes, more than {BROADCAST_LIMIT_SETTING} allows"
        )


def estimate_broadcast_bytes(df: DataFrame, further_columns: int = 0) -> int:
    """Estimate the hash table size of a flat DataFrame, plus ``further_columns`` numeric or timestamp columns."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(
        string_sizes,
        F.lit(BYTES_PER_ROW + BYTES_PER_COLUMN * (len(df.columns) + further_columns)),
    )
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread: Column,
    statistics: KeyStatistics | None = None,
) -> DataFrame:
    """Inner join, salting hot keys with the hash ``spread`` and replicating dimension rows for those keys only.

    The salt is deterministic, so a retried task sends every row to the same partition. Without ``statistics`` for
    the source table, finding the hot keys costs an extra scan of the facts.
    """
    num_salts = facts.sparkSession.sparkContext.defaultParallelism * SALTS_PER_CORE
    is_hot = F.col(key).isin(
        statistics.hot_keys(key) if statistics else hot_keys(facts, key)
    )
    salt_column = unique_column_name(facts, "salt")
    salted_facts = facts.withColumn(
        salt_column, F.when(is_hot, F.pmod(spread, num_salts).cast("int")).otherwise(0)
    )
    replicated = dimension.withColumn(
        salt_column,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_facts.join(replicated, [key, salt_column]).drop(salt_column)


def hot_keys(facts: DataFrame, key: str) -> list:
    """Return up to a thousand keys whose share of the rows exceeds ``HOT_KEY_THRESHOLD``.

    Frequencies are estimated from a sample. Estimation errors affect only partition balance, never the join result.
    """
    sample = facts.select(key).dropna().sample(SAMPLE_FRACTION, seed=0)
    top_keys, total = sample.selectExpr(
        f"approx_top_k({key}, {round(1 / HOT_KEY_THRESHOLD)})", "count(*)"
    ).first()
    return [
        value for value, count in top_keys if count > max(total * HOT_KEY_THRESHOLD, 1)
    ]
