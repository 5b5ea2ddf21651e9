"""Drop the rows of a large table that cannot match a join, before the shuffle.

The join key range is pushed down to the scan so that it skips older files. Rows within the range are checked against a
broadcast Bloom filter. All bits for a key are in one 64-bit word, so each row needs a single lookup, and the filter's
size scales with the number of keys rather than their range.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.dimensions import broadcast_limit
from vouchline.operators.relational import Keys, unique_column_name, key_list

BITS_PER_KEY = 16
MAX_HASH_FUNCTIONS = 5
WORDS_PER_BLOCK = 16
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK
BYTES_PER_BLOCK = 8 * WORDS_PER_BLOCK + 80


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file-based table, this does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcast_anyway(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def bloom_prefilter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys_df``, with a false positive rate of about 1 in 200.

    ``keys_df`` is a materialized, single-column table. The filter size is capped at the broadcast limit, so exceeding
    its capacity only raises the false positive rate.
    """
    in_range, bloom_filter, might_contain = _build_key_filter(df, key, keys_df)
    return df.where(in_range).join(bloom_filter, might_contain, "left_semi")


def bloom_anti_join(df: DataFrame, keys: Keys, excluded_df: DataFrame) -> DataFrame:
    """Run an exact anti join of two materialized tables, shuffling only the rows of ``df`` that may match."""
    keys = key_list(keys)
    excluded_df = excluded_df.select(keys)
    if is_broadcast_anyway(excluded_df) or is_broadcast_anyway(df):
        return df.join(excluded_df, keys, "left_anti").select(df.columns)
    _, bloom_filter, might_contain = _build_key_filter(df, keys[0], excluded_df)
    candidates = df.join(bloom_filter, might_contain, "left_semi")
    return df.join(bloom_filter, might_contain, "left_anti").unionByName(
        candidates.join(excluded_df, keys, "left_anti")
    )


def _build_key_filter(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[Column, DataFrame, Column]:
    """Build the range predicate, Bloom filter and filter join condition for the first column of ``keys_df``."""
    keys = keys_df.select(keys_df[0].cast(df.schema[key].dataType).alias(key))
    num_keys, min_key, max_key = keys.agg(
        F.approx_count_distinct(key), F.min(key), F.max(key)
    ).first()
    max_blocks = max(broadcast_limit(df.sparkSession) // BYTES_PER_BLOCK, 1)
    num_blocks = min(num_keys * BITS_PER_KEY // BITS_PER_BLOCK + 1, max_blocks)
    num_hashes = min(
        math.ceil(math.log(2) * num_blocks * BITS_PER_BLOCK / max(num_keys, 1)),
        MAX_HASH_FUNCTIONS,
    )

    key_hash = f"xxhash64({key})"
    block = f"pmod({key_hash} >> 34, {num_blocks})"
    word = f"int(pmod({key_hash} >> 30, {WORDS_PER_BLOCK}))"
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {6 * i}) & 63))" for i in range(num_hashes)
    )
    words = F.array(
        *(F.expr(f"bit_or(if(word = {i}, mask, 0L))") for i in range(WORDS_PER_BLOCK))
    )
    bloom_filter = (
        keys.selectExpr(f"{block} AS block", f"{word} AS word", f"{mask} AS mask")
        .groupBy("block")
        .agg(words)
    )

    block_col = unique_column_name(df, "filter_block")
    words_col = unique_column_name(df, "filter_words")
    might_contain = F.expr(
        f"{block_col} = {block} AND (~{words_col}[{word}] & ({mask})) = 0"
    )
    return (
        F.col(key).between(min_key, max_key),
        F.broadcast(bloom_filter.toDF(block_col, words_col)),
        might_contain,
    )
