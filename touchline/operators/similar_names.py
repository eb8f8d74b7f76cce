"""Fuzzy join of event and roster names by trigram similarity, across both full datasets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import normalize_name
from touchline.functions.text import trigrams
from touchline.operators.hot_keys import (
    join_aggregate,
    repartition_evenly,
    get_partition_count,
)
from touchline.sources.scratch import stage

# Two names share an LSH bucket if all hashes in any band match. The probability is 99.4% at
# similarity 0.6, 0.06% at 0.1, and 100% at 1. A lower threshold needs more or shorter bands.
BANDS = 64
HASHES_PER_BAND = 5

# Buckets with more names than this on both sides use prefix filtering instead of a pairwise join.
MAX_BUCKET_SIZE = 32

# Target number of bucket entries per task, so the partition count scales with the input.
ENTRIES_PER_TASK = 1_000_000

_ROUNDING_TOLERANCE = 1e-9

# Columns carried on each bucket entry for candidate generation.
_TEXT_SIGNATURE_COLUMNS = ["text_id", "in_log", "size", "parity"]


def find_similar_names(
    events: DataFrame,
    roster: DataFrame,
    threshold: float = 0.6,
    bands: int = BANDS,
    hashes_per_band: int = HASHES_PER_BAND,
    crowded_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(player, name, similarity)`` for pairs with Jaccard similarity >= ``threshold``.

    MinHash LSH generates candidate pairs, which are then verified exactly, so there may be a few
    false negatives but no false positives. Names in oversized buckets, such as those caused by a
    very common surname, use exact prefix filtering instead, with no loss of recall. Random
    collisions grow quadratically with the number of names, so pairs that cannot qualify are pruned
    as they are generated, before being materialized or shuffled.
    """
    players = events.select("player").dropna().distinct()
    all_names = players.withColumn("text", normalize_name(F.col("player"))).unionByName(
        roster.select(F.col("name").alias("text")).distinct(), allowMissingColumns=True
    )
    texts = stage(
        all_names.select(
            F.xxhash64("player", "text").alias("text_id"),
            F.col("player").isNotNull().alias("in_log"),
            F.coalesce("player", "text").alias("label"),
            F.transform(trigrams(F.col("text")), _encode_trigram).alias("grams"),
        )
    ).filter(F.size("grams") > 0)

    num_partitions = max(
        get_partition_count(texts), texts.count() * bands // ENTRIES_PER_TASK
    )
    signatures = texts.withColumns(
        {"size": F.size("grams"), "parity": _parity(F.col("grams"))}
    )
    bucket_ids = _band_hashes(F.col("grams"), bands, hashes_per_band)
    bucket_window = Window.partitionBy("key")
    side_counts = [
        F.count_if(side).over(bucket_window)
        for side in (F.col("in_log"), ~F.col("in_log"))
    ]
    buckets = stage(
        repartition_evenly(signatures)
        .select(*_TEXT_SIGNATURE_COLUMNS, F.explode(bucket_ids).alias("key"))
        .repartition(num_partitions, "key")
        .withColumn("smaller_side", F.least(*side_counts))
        .filter(F.col("smaller_side") > 0)
    )
    is_oversized = F.col("smaller_side") > crowded_bucket
    candidates = _generate_candidate_pairs(
        buckets.filter(~is_oversized), threshold, num_partitions
    )
    if not buckets.filter(is_oversized).isEmpty():
        skewed_texts = signatures.join(
            buckets.filter(is_oversized).select("text_id").distinct(), "text_id"
        )
        prefix_keys = _build_prefix_filter_keys(stage(skewed_texts), threshold)
        candidates = candidates.unionByName(
            _generate_candidate_pairs(prefix_keys, threshold, num_partitions)
        )

    left = (
        texts.filter("in_log")
        .select("text_id", "label", "grams")
        .toDF("left", "player", "a")
    )
    right = (
        texts.filter("NOT in_log")
        .select("text_id", "label", "grams")
        .toDF("right", "name", "b")
    )
    overlap = F.size(F.array_intersect("a", "b"))
    return (
        candidates.distinct()
        .join(left, "left")
        .join(right, "right")
        .withColumn("similarity", overlap / (F.size("a") + F.size("b") - overlap))
        .select("player", "name", "similarity")
        .filter(F.col("similarity") >= threshold)
    )


def _encode_trigram(gram: Column) -> Column:
    """Pack three 21-bit code points into one long, which compares much faster than a string."""
    first, second, third = (
        F.ascii(gram.substr(pos, 1)).cast("long") for pos in (1, 2, 3)
    )
    return F.shiftleft(first, 42) + F.shiftleft(second, 21) + third


def _parity(grams: Column) -> Column:
    """Compute a 64-bit parity signature in which each trigram flips one bit.

    The Hamming distance between two signatures is a lower bound on the number of differing trigrams.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def flip_bit(acc: Column, gram: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.pmod(F.hash(gram), F.lit(64)))
        )

    return F.aggregate(grams, zero, flip_bit)


def _generate_candidate_pairs(
    keyed_df: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """Return pairs that share a key, pruning those whose parity signatures rule out ``threshold``."""

    def select_side(name: str, condition: str) -> DataFrame:
        df = keyed_df.filter(condition).select("key", "text_id", "size", "parity")
        return df.toDF("key", name, f"{name}_size", f"{name}_parity").repartition(
            num_partitions, "key"
        )

    hamming_distance = F.bit_count(
        F.col("left_parity").bitwiseXOR(F.col("right_parity"))
    )
    max_distance = (F.col("left_size") + F.col("right_size")) * (
        (1 - threshold) / (1 + threshold)
    )
    pairs = select_side("left", "in_log").join(
        select_side("right", "NOT in_log").hint("merge"), "key"
    )
    return pairs.filter(hamming_distance <= max_distance + _ROUNDING_TOLERANCE).select(
        "left", "right"
    )


def _band_hashes(grams: Column, bands: int, hashes_per_band: int) -> Column:
    """Return one LSH bucket ID per band. The trigram set must not be empty."""
    seeds = np.random.default_rng(0).integers(
        2**64, size=(bands, hashes_per_band), dtype=np.uint64
    )
    multipliers = seeds | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def band_hashes(gram_sets: pa.Array) -> pa.Array:
        gram_hashes = gram_sets.flatten().to_numpy().view(np.uint64)
        starts = gram_sets.offsets.to_numpy()[:-1] - gram_sets.offsets[0].as_py()
        buckets = np.zeros((bands, len(gram_sets)), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(gram_hashes * multiplier, starts)
            buckets[band] = buckets[band] * multiplier + min_hashes
        offsets = np.arange(len(gram_sets) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(offsets, buckets.view(np.int64).T.ravel())

    return band_hashes(F.transform(grams, lambda gram: F.xxhash64(gram)))


def _build_prefix_filter_keys(texts: DataFrame, threshold: float) -> DataFrame:
    """Build join keys such that any two texts meeting ``threshold`` share at least one.

    With trigrams sorted by ascending frequency, the overlap of two texts is bounded by the shorter
    suffix starting at their first shared trigram. A trigram is therefore a key only for the partner
    sizes at which its suffix could meet the threshold, and a shared surname that is too short to
    qualify produces no key.
    """
    grams = texts.select(*_TEXT_SIGNATURE_COLUMNS, F.explode("grams").alias("gram"))
    sorted_grams = stage(
        join_aggregate(grams, grams.groupBy("gram").count(), "gram")
        .groupBy(_TEXT_SIGNATURE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            )
        )
    )
    size = F.col("size")
    suffix_length = F.col("size") - F.col("position")
    min_size = F.ceil(size * threshold - _ROUNDING_TOLERANCE)
    max_size = F.floor(
        suffix_length * (1 + threshold) / threshold - size + _ROUNDING_TOLERANCE
    )
    own_class = _size_class(size)
    partner_class = F.col("partner")
    size_classes = F.when(F.col("in_log"), F.array(own_class, partner_class)).otherwise(
        F.array(partner_class, own_class)
    )
    return (
        repartition_evenly(sorted_grams)
        .select("*", F.posexplode("grams").alias("position", "gram"))
        .filter(min_size <= max_size)
        .withColumn(
            "partner",
            F.explode(F.sequence(_size_class(min_size), _size_class(max_size))),
        )
        .select(*_TEXT_SIGNATURE_COLUMNS, F.xxhash64("gram", size_classes).alias("key"))
    )


def _size_class(size: Column) -> Column:
    """Bin sizes on a log scale: about one bin per size for typical names, wider for long ones."""
    return F.floor(F.log1p(size / 64) * 80)
