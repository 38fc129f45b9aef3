"""A Bloom filter stored as a small DataFrame, used to prefilter a large table before a shuffle join to a set of keys.

This is a blocked Bloom filter, following Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters"
(2007): one hash of a key selects a block, and another sets one bit in each of the block's words. Building the filter is
an aggregation and probing it is an equi-join. The number of blocks bounds the broadcast size regardless of the key count.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions.sql import all_of, to_columns

# At 64 bytes per block, this caps the filter at 32 MB.
MAX_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 8

# The false positive rate is about 1 in 1,000 at _KEYS_PER_BLOCK and about 2 in 3 at _KEYS_IN_FULL_BLOCK.
_KEYS_PER_BLOCK, _KEYS_IN_FULL_BLOCK = 32, 192


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that probably match a row of ``keys_df`` on all its columns and rows that definitely do not.

    ``df`` is not shuffled. ``keys_df`` must contain distinct keys and is read twice, so stage it first. Rows with equal
    keys end up in the same output. If the keys would saturate the largest filter, all rows are returned as candidates.
    """
    num_keys = keys_df.count()
    if num_keys > max_blocks * _KEYS_IN_FULL_BLOCK:
        return df, df.limit(0)
    num_blocks = min(max(ceil(num_keys / _KEYS_PER_BLOCK), 1), max_blocks)
    # Cast to common types, because equal numbers of different types hash differently.
    common_types = keys_df.unionByName(df.select(*keys_df.columns)).dtypes
    key_sql = ", ".join(f"CAST({column} AS {dtype})" for column, dtype in common_types)
    block_sql = f"pmod(hash({key_sql}), {num_blocks})"
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright(xxhash64({key_sql}), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }

    word_aggs = to_columns(
        *(f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items())
    )
    bloom_df = keys_df.groupBy(*to_columns(f"{block_sql} AS _block")).agg(*word_aggs)
    might_contain = all_of(
        f"{block_sql} = _block",
        *(f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()),
    )
    candidates_df, unmatched_df = (
        df.join(F.broadcast(bloom_df), F.expr(might_contain), how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df
