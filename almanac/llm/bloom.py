"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with native Spark expressions.

Each value sets one bit in each of the eight 64-bit words of a single block, so a probe reads one cache line.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.sources.scratch import materialize

# Caps the broadcast bitset at 64 MB. Exceeding its capacity adds false positives but never false negatives.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"_word_{word}" for word in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, materialized as a table with one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, value_col: str, bits_per_value: float) -> Self:
        n_blocks = min(
            MAX_BLOCKS,
            max(1, math.ceil(df.count() * bits_per_value / (64 * len(_WORD_COLUMNS)))),
        )
        words = [
            F.bit_or(bit).alias(word)
            for word, bit in zip(_WORD_COLUMNS, _bits(value_col))
        ]
        return cls(
            materialize(
                df.groupBy(_block(value_col, n_blocks).alias("_block")).agg(*words)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for every value in the filter. False positives are possible."""
        joined_df = df.join(
            F.broadcast(self.blocks),
            _block(value_col, self.n_blocks) == F.col("_block"),
            "left",
        )
        all_set = reduce(
            and_,
            [
                F.col(word).bitwiseAND(bit) != 0
                for word, bit in zip(_WORD_COLUMNS, _bits(value_col))
            ],
        )
        return joined_df.withColumn(flag_col, all_set.eqNullSafe(True)).drop(
            "_block", *_WORD_COLUMNS
        )


def _block(value_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(n_blocks))


def _bits(value_col: str) -> list[Column]:
    second_hash = F.xxhash64(F.xxhash64(value_col))
    positions = [
        F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(len(_WORD_COLUMNS))
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
