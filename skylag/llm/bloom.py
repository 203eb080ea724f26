"""A DataFrame-backed blocked Bloom filter, built and probed using only built-in functions.

A key sets one bit in each of the eight 64-bit words of one block, so a probe reads a single row
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import functools
import math
import operator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skylag.scratch import Materialized, get_broadcast_limit, materialize_to_parquet

WORDS_PER_BLOCK = 8

# Size of one block when stored as a row of a broadcast table.
_BLOCK_BYTES = 140


def _block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), num_blocks)


def _word_bit(key_col: str, word: int) -> Column:
    """Return the key's bit mask for one word, selected by six bits of a second hash."""
    bit_index = shiftright(xxhash64(lit("bits"), key_col), 6 * word).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with `blocks` blocks in total; `table` stores only the non-empty ones."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: Materialized, key_col: str, bits_per_key: float = 16) -> Self:
        """Build a filter from `keys`. At 16 bits per key, the false positive rate is about 0.1%.

        The size is capped at the broadcast limit. Beyond that, the false positive rate increases.
        """
        target_blocks = math.ceil(
            keys.row_count * bits_per_key / (64 * WORDS_PER_BLOCK)
        )
        num_blocks = max(
            1,
            min(
                target_blocks,
                get_broadcast_limit(keys.rows.sparkSession) // _BLOCK_BYTES,
            ),
        )
        words = (
            bit_or(_word_bit(key_col, word)).alias(f"word_{word}")
            for word in range(WORDS_PER_BLOCK)
        )
        blocks_df = keys.rows.groupBy(
            _block_index(key_col, num_blocks).alias("block")
        ).agg(*words)
        return cls(materialize_to_parquet(blocks_df), num_blocks)

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` on `key_col` into possible matches and non-matches, without a shuffle."""
        bits_set = (
            self.table[f"word_{word}"].bitwiseAND(_word_bit(key_col, word)) != 0
            for word in range(WORDS_PER_BLOCK)
        )
        same_block = self.table["block"] == _block_index(key_col, self.blocks)
        might_contain = functools.reduce(operator.and_, bits_set, same_block)
        blocks_df = broadcast(self.table)
        return df.join(blocks_df, might_contain, "left_semi"), df.join(
            blocks_df, might_contain, "left_anti"
        )
