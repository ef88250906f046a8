"""Bloom filter pre-filtering, which avoids shuffling most texts in a selective join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.sources.workspace import materialize

_MAX_INDEX_BITS = 20
_KEYS_PER_BLOCK = 4
_BIT_FIELDS = (0, 6, 12, 18)


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` flagging rows whose `keys` may be in `lookup_df`.

    Broadcasts a blocked Bloom filter of at most 2^20 rows of two longs, so `df` is not shuffled.
    There are no false negatives. False positives are rare until the filter saturates at around
    ten million keys, but flagged rows always need an exact join.
    """
    index_bits = min(
        _MAX_INDEX_BITS, (lookup_df.count() // _KEYS_PER_BLOCK + 1).bit_length()
    )
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    block_index = F.shiftrightunsigned(key_hash, 64 - index_bits)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_FIELDS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    blocks = materialize(
        lookup_df.groupBy(block_index.alias("_block")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    return (
        df.withColumn("_block", block_index)
        .join(F.broadcast(blocks), "_block", "left")
        .withColumn(name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_block", "_bits")
    )
