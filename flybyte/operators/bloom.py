"""A Bloom filter of bounded size, for keeping most rows of a large table out of a shuffle.

The filter is a table of blocks. A key belongs to one block, and sets one bit in each of its words. So
building it is one aggregation and asking it is one broadcast join, both in generated code.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flybyte.operators.keyed import MAX_BROADCAST_BYTES

_WORDS = [f"_word_{number}" for number in range(8)]
_TARGET_KEYS_PER_BLOCK = 8

MAX_BLOCKS = MAX_BROADCAST_BYTES // (8 * len(_WORDS))
# The number of keys at which a filter of the greatest size lets one in a hundred other rows pass.
CAPACITY = 50 * MAX_BLOCKS


@dataclass(frozen=True)
class BloomFilter:
    """Divides rows into those that may have one of some keys, and those that certainly don't."""

    blocks: DataFrame
    has_key: Column

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS) -> Self:
        """A filter for about `n_keys` rows of key columns. With more, it only lets more other rows pass."""
        n_blocks = min(n_keys // _TARGET_KEYS_PER_BLOCK + 1, max_blocks)
        digest = xxhash64(*keys.columns)
        block = pmod(F.hash(digest), lit(n_blocks))
        bits = {
            word: _bit_mask(shiftright(digest, 6 * at).bitwiseAND(63))
            for at, word in enumerate(_WORDS)
        }
        blocks = keys.groupBy(block.alias("_block")).agg(
            *(bit_or(bits[word]).alias(word) for word in bits)
        )
        are_set = (col(word).bitwiseAND(bits[word]) != 0 for word in bits)
        return cls(blocks, reduce(and_, are_set, col("_block") == block))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Every row that has one of the keys, and a few others."""
        return rows.join(broadcast(self.blocks), self.has_key, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """The rest of the rows."""
        return rows.join(broadcast(self.blocks), self.has_key, "left_anti")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
