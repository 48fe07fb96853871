"""Sets of whole numbers as bitmaps, small enough to be sent to the rows of a large table.

A bitmap holds one bit for each of 32,768 numbers that follow each other, in 4 kB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK, _BITS = "_ferry_block", "_ferry_bits"


def marked(df: DataFrame, number: Column, members: DataFrame, member: Column, name: str) -> DataFrame:
    """``df`` with a boolean ``name``: whether ``number`` is among the ``member`` numbers of ``members``.

    The bitmaps are broadcast, so no row of ``df`` is shuffled.
    """
    maps = (members.groupBy(F.bitmap_bucket_number(member).alias(_BLOCK))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias(_BITS)))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(_BITS, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(maps), F.bitmap_bucket_number(number) == F.col(_BLOCK), "left")
            .withColumn(name, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
            .drop(_BLOCK, _BITS))
