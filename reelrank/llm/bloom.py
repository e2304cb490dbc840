"""A blocked Bloom filter, built and probed with column expressions only.

All bits for a key fall in a single 256-bit block, so the filter is stored as a table with one row per block and
each probe is a single-row lookup.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelrank.limits import pieces
from reelrank.llm.corpus import size_aware_join

WORDS_PER_BLOCK = 4
BITS_PER_WORD = 2
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16


def apply_bloom_filter(
    df: DataFrame, members_df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` may be in ``members_df``, with false positives but no false negatives."""
    num_blocks = pieces(members_df.count() * bits_per_key, 64 * WORDS_PER_BLOCK)
    # Salt the second hash with a constant so that the bit positions are independent of the block index.
    hash_cols = pmod(xxhash64(key), lit(num_blocks)).alias("block"), xxhash64(
        lit(1), key
    ).alias("choice")
    masks = {f"word_{word}": _word_bitmask(word) for word in range(WORDS_PER_BLOCK)}
    bloom_df = (
        members_df.select(*hash_cols)
        .groupBy("block")
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed_df = size_aware_join(
        df.select(struct("*").alias("row"), *hash_cols), bloom_df, "block"
    )
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) == mask for word, mask in masks.items())
    )
    return probed_df.filter(all_bits_set).select("row.*")


def _word_bitmask(word_index: int) -> Column:
    """Build a key's bitmask for one 64-bit word of its block. Each position uses six bits of the ``choice`` hash."""
    field_indices = range(word_index * BITS_PER_WORD, (word_index + 1) * BITS_PER_WORD)
    bit_positions = [
        shiftrightunsigned("choice", 6 * i).bitwiseAND(63).cast("int")
        for i in field_indices
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
