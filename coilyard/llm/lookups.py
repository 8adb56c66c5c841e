"""Selective joins between a table with many or large rows, such as documents, and a materialized lookup table.

A small lookup is broadcast. For a larger one, a fixed-size Bloom filter is broadcast and only rows that pass it are
shuffled. The filter is a table of blocks where a key sets one bit per word of its block, so it runs in pure Spark SQL.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.operators.partitioning import fits_broadcast
from coilyard.workspace import materialize

# The Bloom filter has at most 2 ** 18 rows of seven 64-bit words, or 23 MB when broadcast.
BLOCK_BITS = 18
BLOCK_WORDS = 7
PLACE_BITS = 6

# Above this many keys per block, the false positive rate exceeds one third and the filter is not worth its cost.
MAX_BLOCK_KEYS = 140


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join, keeping ``rows`` columns first and in order."""

    def join_on_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, rows[key] == lookup_df[key], how).drop(
            lookup_df[key]
        )

    if fits_broadcast(lookup_df):
        return join_on_key(rows, F.broadcast(lookup_df))
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, key)
    joined_df = join_on_key(candidates_df, lookup_df.hint("merge"))
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible lookup matches and definite non-matches on ``key``, without shuffling them."""
    if (
        rows.schema[key].dataType != lookup_df.schema[key].dataType
        or lookup_df.count() > MAX_BLOCK_KEYS << BLOCK_BITS
    ):
        return rows, rows.limit(0)
    block, masks = _block_and_bits(lookup_df[key])
    bloom_df = materialize(
        lookup_df.groupBy(block.alias("block")).agg(
            F.array(*map(F.bit_or, masks)).alias("words")
        )
    )
    block, masks = _block_and_bits(rows[key])
    bit_checks = (
        bloom_df["words"][i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    )
    is_hit = reduce(and_, bit_checks, bloom_df["block"] == block)
    return rows.join(F.broadcast(bloom_df), is_hit, "left_semi"), rows.join(
        F.broadcast(bloom_df), is_hit, "left_anti"
    )


def _block_and_bits(key: Column) -> tuple[Column, list[Column]]:
    """Return a key's block index (from the high bits of its hash) and one bitmask per word (from the low bits)."""
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, i * PLACE_BITS).bitwiseAND(2**PLACE_BITS - 1)
        for i in range(BLOCK_WORDS)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]
    return F.shiftrightunsigned(key_hash, 64 - BLOCK_BITS), masks
