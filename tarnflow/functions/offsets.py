"""Offset sets encoded as bitmaps of 64-bit words.

Offsets are dense within a partition, so grouping by word shuffles 64 times fewer rows and also deduplicates them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    getbit,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

WORD_BITS = 64


def word_start() -> Column:
    """Return the first offset of the bitmap word containing `msg_offset`."""
    return col("msg_offset").bitwiseAND(-WORD_BITS).alias("word_start")


def offset_bitmask() -> Column:
    """Return a bitmask with only the bit for `msg_offset` set."""
    bit_index = col("msg_offset").bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def count_offsets_from(bits: Column, offset: Column) -> Column:
    """Count the offsets in a bitmap word that are at or above `offset`, or all of them if `offset` is null."""
    shift = greatest(offset - col("word_start"), lit(0))
    remaining_bits = call_function("shiftrightunsigned", bits, shift.cast("int"))
    return when(shift < WORD_BITS, bit_count(remaining_bits)).otherwise(0)


def run_ends(bits: Column) -> Column:
    """Keep only the first and last bit of each run of consecutive set bits."""
    interior_bits = bits.bitwiseAND(shiftleft(bits, 1)).bitwiseAND(
        shiftrightunsigned(bits, 1)
    )
    return bits.bitwiseXOR(interior_bits)


def set_bit_positions(bits: Column) -> Column:
    """Return the zero-based positions of the set bits in a bitmap word."""
    return F.filter(
        sequence(lit(0), lit(WORD_BITS - 1)),
        lambda bit_index: getbit(bits, bit_index) == 1,
    )
