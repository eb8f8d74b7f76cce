"""Split a large table by a small set of keys using a Bloom filter, without shuffling the table.

The filter has a bounded size and is broadcast. It has no false negatives but can have false
positives, so matching rows still need an exact check. The false positive rate is about 1% at three
million keys and increases beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.warehouse import unsorted_writes

# Partition directories for the matching and non-matching rows, when written to disk.
CAUGHT = "sieve_caught=true"
PASSED = "sieve_caught=false"

# Maximum number of 64-bit words in the filter. Each key sets a few bits in a single word.
SIEVE_WORDS = 1 << 19

_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match a key in ``keys_df`` and those that cannot.

    Null is treated as a key. ``rows`` must have the columns of ``keys_df``, with the same types.
    """
    return _split_by_hashes(
        rows,
        keys_df.columns,
        keys_df.select(F.xxhash64(*keys_df.columns).alias("key_hash")),
    )


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str], into: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have a duplicate ``key`` and those known to be unique.

    Only key hashes are shuffled. ``rows`` is read several times and must be deterministic.
    If ``into`` names a new directory, both outputs are written there in one pass and read back.
    """
    hash_counts = rows.groupBy(F.xxhash64(*key).alias("key_hash")).count()
    return _split_by_hashes(rows, key, hash_counts.filter(F.col("count") > 1), into)


def _split_by_hashes(
    rows: DataFrame, key: Sequence[str], key_hashes: DataFrame, into: str | None = None
) -> tuple[DataFrame, DataFrame]:
    word_index, mask = _bloom_word_and_mask(F.col("key_hash"))
    bloom_filter = key_hashes.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*key))
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    is_candidate = F.zeroifnull("sieve_bits").bitwiseAND(mask) == mask
    flagged_df = joined_df.withColumn("sieve_caught", is_candidate).drop(
        *bloom_filter.columns
    )
    if into:
        with unsorted_writes(rows.sparkSession, partitions=2):
            flagged_df.write.partitionBy("sieve_caught").parquet(into)
        flagged_df = rows.sparkSession.read.schema(flagged_df.schema).parquet(into)
    is_candidate = F.col("sieve_caught")
    return tuple(
        flagged_df.filter(condition).drop("sieve_caught")
        for condition in (is_candidate, ~is_candidate)
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index, from the low bits of its hash, and bit mask, from the high bits."""
    mask = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    for i in range(1, _BITS_PER_KEY + 1):
        bit_position = F.shiftright(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return F.pmod(key_hash, F.lit(SIEVE_WORDS)), mask
