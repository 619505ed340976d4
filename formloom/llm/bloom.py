"""A blocked Bloom filter implemented with DataFrame operations.

All bits for a key fall in one 256-bit block, so a probe is a single lookup in a broadcast table of
blocks and a few bit tests. See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from formloom.operators import sizes
from formloom.storage import materialize

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 21

_WORD_COLUMNS = ("_bloom_0", "_bloom_1", "_bloom_2", "_bloom_3")
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but never false negatives."""

    key: Sequence[str]
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ) -> BloomFilter:
        """Build a filter from the rows of ``keys``, which is scanned twice.

        The default of 16 bits per key gives a false positive rate of about 1 in 700. The filter is capped at
        ``max_blocks`` 32-byte blocks to bound the broadcast size; exceeding that capacity only raises the rate.
        """
        n_blocks = min(
            sizes.row_count(keys) * bits_per_key // _BLOCK_BITS + 1, max_blocks
        )
        assigned = _assign_blocks(keys, keys.columns, n_blocks)
        blocks = assigned.groupBy("_bloom_block").agg(
            *(bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS))
        )
        return cls(keys.columns, n_blocks, materialize(blocks, "bloom"))

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, true if the row's key may be in the set. Key names and types must match the filter's."""
        probed = _assign_blocks(df, self.key, self.n_blocks).join(
            broadcast(self.blocks), "_bloom_block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(i)).eqNullSafe(_bit_mask(i))
                for i, word in enumerate(_WORD_COLUMNS)
            ),
        )
        return probed.select(*df.columns, all_bits_set.alias(output_col))


def _assign_blocks(df: DataFrame, key_cols: Sequence[str], n_blocks: int) -> DataFrame:
    hashed = df.withColumn("_bloom_bits", xxhash64(*key_cols))
    return hashed.withColumn(
        "_bloom_block", pmod(xxhash64("_bloom_bits"), lit(n_blocks))
    )


def _bit_mask(word_index: int) -> Column:
    """Return the mask of the two bits a key sets in one word of its block, each selected by six bits of its hash."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_bloom_bits, {12 * word_index + i}) & 63))"
            for i in (0, 6)
        )
    )
