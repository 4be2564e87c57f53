"""Pre-filter wide rows with a Bloom filter before a selective join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``keys_df`` and rows whose key definitely is not.

    The keys in ``keys_df`` are hashed into a bitmap of 2 ** 27 bits whose non-zero words are broadcast, so ``df``
    is not shuffled. The bitmap size is fixed: beyond tens of millions of keys it saturates and the false
    positive rate rises.
    """
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias("_word")
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmap = keys_df.groupBy(word_index).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "_bits"
        )
    )
    probed = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    might_match = F.getbit("_bits", bit_index).eqNullSafe(1)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)
