"""A blocked Bloom filter, built and probed using only DataFrame functions.

A key sets one bit in each of the eight 64-bit words of a single block, so each probe needs only one
lookup. The filter is stored as a table with one row per non-empty block.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.staging import checkpoint_to_parquet

WORDS = tuple(f"bloom_word_{i}" for i in range(8))
BLOCK_BITS = 64 * len(WORDS)
BITS_PER_KEY = 16
# Limits the broadcast to 64 MB of bits. The false positive rate rises beyond 33 million keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored as a table of non-empty blocks and the total block count."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, bits_per_key: float = BITS_PER_KEY
    ) -> "BloomFilter":
        """Build a filter from a column. 16 bits per key gives about 0.1% false positives."""
        num_blocks = min(
            MAX_BLOCKS, max(1, math.ceil(keys_df.count() * bits_per_key / BLOCK_BITS))
        )
        word_aggs = [
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(key_col).items()
        ]
        return cls(
            checkpoint_to_parquet(
                keys_df.groupBy(_block_index(key_col, num_blocks)).agg(*word_aggs),
                "bloom-filter",
            ),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key may be in the filter: all true matches, plus false positives."""
        probed_df = df.select("*", _block_index(key_col, self.blocks))
        probed_df = probed_df.join(F.broadcast(self.table), "bloom_block")
        all_bits_set = reduce(
            and_,
            [
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key_col).items()
            ],
        )
        return probed_df.filter(all_bits_set).select(df.columns)


def _block_index(key_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_blocks)).alias("bloom_block")


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return a key's single-bit mask for each word, each derived from six bits of a second hash."""
    key_hash = F.xxhash64(key_col, F.lit("bits"))
    bit_positions = {
        word: F.shiftright(key_hash, 6 * i).bitwiseAND(63)
        for i, word in enumerate(WORDS)
    }
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, pos.cast("int"))
        for word, pos in bit_positions.items()
    }
