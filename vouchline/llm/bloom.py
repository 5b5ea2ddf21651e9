"""A blocked Bloom filter stored as a DataFrame, built and probed in pure Spark SQL.

Each key maps to one block of eight 64-bit words and sets one bit per word. Building the filter therefore takes one
aggregation, and probing it takes one lookup in a broadcast hash table.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.dimensions import broadcast_limit
from vouchline.operators.relational import unique_column_name
from vouchline.sources.scratch import materialize

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
BYTES_PER_BLOCK = 160


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter's non-empty blocks, as ``(number, words)`` rows, and its total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, key_count: int) -> "BloomFilter":
        """Build a filter with a false positive rate of about 0.1%.

        Its size is capped at the broadcast limit; beyond that, more keys only raise the false positive rate.
        """
        max_blocks = max(1, broadcast_limit(keys_df.sparkSession) // BYTES_PER_BLOCK)
        block_count = min(key_count // KEYS_PER_BLOCK + 1, max_blocks)
        words = F.array(*(F.bit_or(mask) for mask in _bit_masks(key)))
        blocks = keys_df.groupBy(_block_index(key, block_count).alias("number")).agg(
            words.alias("words")
        )
        return cls(materialize(blocks), block_count)

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter, including false positives."""
        return self._probe(df, key, "left_semi")

    def sure_misses(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: str, how: str) -> DataFrame:
        block_col = unique_column_name(df, "block_number")
        words_col = unique_column_name(df, "block_words")
        bits_set = (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        )
        is_hit = reduce(
            and_, bits_set, F.col(block_col) == _block_index(key, self.block_count)
        )
        return df.join(F.broadcast(self.blocks.toDF(block_col, words_col)), is_hit, how)


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word, each selected by six bits of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
