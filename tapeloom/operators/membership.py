"""Approximate key membership using a broadcast Bloom filter, without shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, which caps the broadcast size.
BITMAP_WORDS = 2**20


def with_approx_membership(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose ``key`` is in ``lookup``, with rare false positives but no false negatives."""
    word_idx = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {BITMAP_WORDS})")
    mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = lookup.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    joined = df.withColumn("word", word_idx).join(F.broadcast(bitmap), "word", "left")
    return joined.select(
        *df.columns, (F.zeroifnull("bits").bitwiseAND(mask) != 0).alias(flag_col)
    )
