"""Telling apart rows that may share a key with a set of keys from rows that surely don't, without shuffling them.

A set of keys becomes a bitmap of fixed size that every task gets. A key in the set always has its bit set; another key
has it set only by chance, about once in a hundred for a set of 600,000. So rows without a bit can stay where they are, and only the
few others go on to an exact join or grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB of bits, however many keys there are.
SLOTS = 1 << 26


def _slot(keys: Sequence[str | Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)) + 1


def key_marks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bitmap of the keys in ``df``, in pieces of 4 kB."""
    slots = df.select(_slot(keys).alias("_slot"))
    return slots.groupBy(F.bitmap_bucket_number("_slot").alias("_piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))


def with_mark(df: DataFrame, marks: DataFrame, keys: Sequence[str | Column], name: str = "_marked") -> DataFrame:
    """Add whether a row's key may be among the marked ones; False is certain."""
    place = F.bitmap_bit_position(_slot(keys))
    piece = df.withColumn("_piece", F.bitmap_bucket_number(_slot(keys))).join(F.broadcast(marks), "_piece", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.call_function("div", place, F.lit(8)).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, (place % 8).cast("int")) == 1
    return piece.withColumn(name, F.col("_bits").isNotNull() & bit).drop("_piece", "_bits")
