"""Near-duplicate detection with SimHash, finding every match within a Hamming radius.

Identical fingerprints are deduplicated first. Two fingerprints that differ in at most ``r`` bits
match exactly on one of ``r + 1`` disjoint bit masks, so only those candidates are compared, using
bit slicing. Oversized buckets are split recursively by the same rule, on the bits that vary within
them. This handles both dense clusters of near duplicates and very large corpora, and no task ever
holds more than ``max_bucket`` members of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.bit_slices import find_component_roots
from touchline.llm.components import smallest_reachable
from touchline.llm.lookups import skew_aware_lookup
from touchline.sources.scratch import keeps_only_result, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 4096

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a full text: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint zero.
    """
    return texts.apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates into connected components, as ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id in the component. Returns one row per id, and no rows for
    empty input. Rows with a null id are ignored. Rows that share an id count as one document,
    represented by the text with the lowest hash.
    """
    hashed = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint("text", shingle_words).alias("fingerprint"),
        F.xxhash64("text").alias("text_hash"),
    )
    prints = hashed.groupBy("doc_id").agg(
        F.min_by("fingerprint", "text_hash").alias("fingerprint")
    )
    return group_fingerprints(stage(prints), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per group, the one with the smallest id, plus all rows with a null id."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("order"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("order"))
    first_per_id = (
        rows.filter(F.col("doc_id").isNotNull())
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    deduplicated = first_per_id.join(stage(duplicate_ids), "doc_id", "anti").select(
        "row.*"
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def group_fingerprints(
    prints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a ``doc_id, fingerprint`` table, which should be cheap to rescan."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    components = _find_duplicate_components(prints, max_distance, max_bucket)
    return skew_aware_lookup(prints, components, "fingerprint", "copies").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


@keeps_only_result
def _find_duplicate_components(
    prints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return the component of each fingerprint that has a document other than the component root."""
    distinct_fingerprints = stage(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    buckets = (
        reduce(
            DataFrame.union,
            _build_bounded_buckets(distinct_fingerprints, max_distance + 1, max_bucket),
        )
        .repartition("bucket")
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "fingerprint"))).alias(
                "members"
            )
        )
        .filter(F.size("members") > 1)
    )
    edges = buckets.mapInArrow(
        partial(_find_bucket_edges, radius=max_distance), "node long, first long"
    )
    return (
        distinct_fingerprints.join(smallest_reachable(edges), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "copies", F.coalesce("root", "node").alias("component_id")
        )
    )


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame, parts: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield ``node, fingerprint, bucket`` tables in which any two near duplicates share a bucket."""
    initial_masks = [
        np.uint64(sum(1 << bit for bit in range(part, 64, parts)))
        for part in range(parts)
    ]
    masks = F.array(
        *[F.lit(int(mask.view(np.int64))).cast("long") for mask in initial_masks]
    )
    pending = distinct_fingerprints.withColumns({"bucket": F.lit(0), "masks": masks})
    while True:
        bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        exploded = pending.withColumn("mask", F.explode("masks"))
        members = exploded.select("node", "fingerprint", bucket.alias("bucket"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_buckets = stage(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter((F.col("size") > max_bucket) & (F.bit_count("varying") >= parts))
            .select(
                "bucket",
                "size",
                _split_bits_round_robin(F.col("varying"), parts).alias("masks"),
            )
        )
        if oversized_buckets.isEmpty():
            yield members
            return
        with_masks = stage(
            skew_aware_lookup(members, oversized_buckets, "bucket", "size")
        )
        yield with_masks.filter(F.col("masks").isNull()).select(members.columns)
        pending = with_masks.filter(F.col("masks").isNotNull())


def _split_bits_round_robin(bits: Column, parts: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``parts`` disjoint masks."""
    one = F.lit(1).cast("long")
    set_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
    single_bit_masks = F.transform(
        set_positions, lambda pos: F.call_function("shiftleft", one, pos)
    )

    def build_mask(part: int) -> Column:
        assigned_bits = F.filter(
            single_bit_masks, lambda _, index: index % parts == part
        )
        return F.aggregate(assigned_bits, one - 1, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(build_mask, range(parts)))


def _compute_fingerprints(batch: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = texts.split_lowercase_words(batch)
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    widths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    flat_shingles = words.take(
        texts.concat_ranges(texts.concat_ranges(offsets[:-1], n_shingles), widths)
    )
    shingles = pa.LargeListArray.from_arrays(
        texts.lengths_to_offsets(widths), flat_shingles
    )
    hashes = texts.xxh64(pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary())))

    bin_offsets = np.repeat(np.arange(len(batch)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per bucket member, to the first member of its connected component."""
    for batch in batches:
        nodes, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        offsets = texts.lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        roots = nodes[
            find_component_roots(fingerprints.view(np.uint64), offsets, radius)
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "first": roots[nodes != roots]}
        )
