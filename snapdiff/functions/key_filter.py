"""A Bloom filter over many keys, as a small table that joins with any number of rows.

Each key sets one bit. Bits are kept in rows of 4 KB, so the filter is a table and the rows to be tested meet it in a
broadcast join, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 16 bits a key, one in 16 other rows passes. The filter holds at most 64 MB; beyond that, more rows pass.
BITS_PER_KEY = 16
MOST_BITS = 1 << 29
ROW_BITS = 1 << 15


def keep_likely(rows: DataFrame, key: Column, keys: DataFrame, of_keys: Column, count: int) -> DataFrame:
    """The rows whose ``key`` occurs among ``of_keys``, and few others. Keys are 64-bit hashes.

    ``count`` is the number of keys. No row whose key occurs is lost; an exact join has to follow.
    """
    bits = F.lit(min(max(count * BITS_PER_KEY, ROW_BITS), MOST_BITS))
    at = F.pmod(of_keys, bits)
    filled = (
        keys.select(F.floor(at / ROW_BITS).alias("_bits_row"), (at % ROW_BITS).alias("bit"))
        .groupBy("_bits_row")
        .agg(F.bitmap_construct_agg("bit").alias("_bits"))
    )
    place = F.pmod(key, bits)
    tested = rows.withColumns({"_bits_row": F.floor(place / ROW_BITS), "_bit": (place % ROW_BITS).cast("int")})
    byte = F.conv(F.hex(F.substr("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, _bit % 8)")) != 0
    return tested.join(F.broadcast(filled), "_bits_row").where(is_set).select(*rows.columns)
