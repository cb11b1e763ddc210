"""A blocked Bloom filter stored as a table, so that it can scale far beyond the memory of a single machine.

Each key sets a few bits of a single 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is then an
aggregation and probing it an equi-join, both on uniformly hashed word indexes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.storage import Location, save_table

# At most 3.2 bytes per key before compression, for about 1% false positives.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class BloomFilter:
    """A persisted Bloom filter over a set of keys, with no false negatives and about 1% false positives."""

    location: Location

    def build(self, df: DataFrame, key: str) -> BloomFilter:
        """Build and save the filter for all non-null values of `key`."""
        word_count = max(1, math.ceil(df.count() / _KEYS_PER_WORD))
        non_null_df = df.filter(F.isnotnull(key))
        words_df = non_null_df.groupBy(_word(key, word_count).alias("_word")).agg(
            F.bit_or(_bit_mask(key)).alias("_bits")
        )
        save_table(words_df, self.location / "words")
        (self.location / "word-count.txt").create_text(str(word_count))
        return self

    def with_answer(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Probe the filter and add `output_column`, which is false only for keys that are definitely not in the set."""
        word_count = int((self.location / "word-count.txt").read_text())
        words_df = df.sparkSession.read.schema("_word bigint, _bits bigint").parquet(
            (self.location / "words").path
        )
        joined = df.join(words_df, _word(key, word_count) == F.col("_word"), "left")
        return joined.select(
            *df.columns,
            F.col("_bits")
            .bitwiseAND(_bit_mask(key))
            .eqNullSafe(_bit_mask(key))
            .alias(output_column),
        )


def _word(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    # A shift uses only the lowest six bits of the shift amount, so each 6-bit slice of a second hash selects one bit.
    second_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, F.shiftright(second_hash, 6 * i) % 64)
        for i in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
