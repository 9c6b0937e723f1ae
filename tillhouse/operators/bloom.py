"""Bloom filter for pre-filtering wide rows when a join's other side is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

# Maximum filter size in 64-bit words, regardless of how many hashes are inserted.
FILTER_WORDS = 2**19

# A hash's low bits select a word. The 6-bit field at each of these offsets selects a bit to set.
_BIT_FIELDS = (40, 46, 52, 58)


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_col: str
) -> DataFrame:
    """Filter `probe_df` to the rows whose 64-bit hash in `hash_col` may be in `build_df`.

    A Bloom filter of bounded size is broadcast, so `probe_df` is not shuffled. With millions of
    hashes in `build_df` the false positive rate rises, but there are never false negatives.
    """
    word_index = pmod(hash_col, lit(FILTER_WORDS))
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
        for offset in _BIT_FIELDS
    )
    words = build_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask})").alias("_set")
    )
    has_bits = expr(f"(({mask}) & ~_set) = 0")
    return probe_df.join(
        broadcast(words), (word_index == col("_word")) & has_bits, "left_semi"
    )
