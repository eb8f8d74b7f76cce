"""Pack a corpus into length-bucketed batches, minimizing padding for the given bucket count.

Each document is split into sequences of at most ``max_length`` tokens, and each sequence is padded
to its bucket's length. Bucket boundaries are chosen by dynamic programming over the length
histogram. A batch holds as many sequences from one bucket as fit in ``batch_tokens``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.lookups import skew_aware_lookup
from touchline.llm.tokenizing import token_count
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df

LANE_SEQUENCES = 1024


def pack_by_length(
    documents: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 1 << 16,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign all of each document's tokens, plus one trailing end token, to batches.

    Returns one row per sequence: ``doc_id``; ``copy``, which distinguishes duplicate rows; the span
    as ``token_start`` and ``n_tokens``; the ``bucket`` and its ``padded_length``; and the
    zero-based ``batch_id`` and ``slot``. Only the last batch of a bucket can have empty slots.

    ``tokens`` is the document's token count, computed from its full text by default. A document
    with null or empty text, or a null or negative count, consists of just the end token. Rows with
    a null ID are also packed, and empty input produces no batches. The output is deterministic for
    the same rows and ``seed``.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and n_buckets at least 1"
        )
    spark = documents.sparkSession
    tokens = token_count(spark) if tokens is None else tokens
    sequences_df = stage(_split_into_sequences(documents, tokens, max_length))

    # Safe to collect: one row per distinct length, so at most ``max_length`` rows.
    histogram = sequences_df.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    limits = optimal_bucket_limits(lengths, counts, n_buckets)
    bucket_ids = np.searchsorted(limits, lengths)
    bucket_sizes = np.bincount(bucket_ids, counts, len(limits)).astype(np.int64)
    batch_sizes = batch_tokens // limits
    n_batches = -(-bucket_sizes // batch_sizes)
    bucket_metadata = [
        limits,
        batch_sizes,
        np.cumsum(n_batches) - n_batches,
        bucket_sizes // LANE_SEQUENCES + 1,
    ]
    bucket_lookup_df = create_literal_df(
        spark,
        np.column_stack(
            [lengths, bucket_ids, *(values[bucket_ids] for values in bucket_metadata)]
        ).tolist(),
        "n_tokens long, bucket int, padded_length long, slots long, first_batch long, n_lanes long",
    )
    numbered_df = _add_bucket_row_numbers(
        sequences_df.join(F.broadcast(bucket_lookup_df), "n_tokens"), seed
    )
    return numbered_df.select(
        *("doc_id", "copy", "token_start", "n_tokens", "bucket", "padded_length"),
        F.expr("first_batch + number div slots").alias("batch_id"),
        (F.col("number") % F.col("slots")).alias("slot"),
    )


def optimal_bucket_limits(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to ``n_buckets`` bucket lengths that minimize padding. ``lengths`` must ascend."""
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    # min_cost[k, j] is the minimum total padded size of the j shortest lengths using k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    best_split = np.zeros(min_cost.shape, int)
    for end, length in enumerate(lengths, start=1):
        costs = min_cost[:-1, :end] + (cum_counts[end] - cum_counts[:end]) * length
        min_cost[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    limits, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = best_split[bucket, end]
    return np.array(limits[::-1], np.int64)


def padding_report(packed: DataFrame) -> DataFrame:
    """Count the sequences, batches, real tokens and padding in each ``pack_by_length`` bucket."""
    return packed.groupBy("bucket", "padded_length").agg(
        F.count("*").alias("sequences"),
        (F.max("batch_id") - F.min("batch_id") + 1).alias("batches"),
        F.sum("n_tokens").alias("tokens"),
        F.sum(F.col("padded_length") - F.col("n_tokens")).alias("padding"),
    )


def _split_into_sequences(
    documents: DataFrame, tokens: Column, max_length: int
) -> DataFrame:
    """Split each document into sequences of at most ``max_length`` tokens.

    To avoid skew, duplicate rows are counted before the shuffle and numbered across tasks after it.
    """
    total_tokens = (F.greatest(tokens.cast("long"), F.lit(0)) + 1).alias("total")
    copy_counts_df = (
        documents.select("doc_id", total_tokens).groupBy("doc_id", "total").count()
    )
    last_copy = F.col("count") - 1
    chunk_starts = F.sequence(F.lit(0), last_copy, F.lit(LANE_SEQUENCES))
    copy_chunks_df = copy_counts_df.withColumn("first", F.explode(chunk_starts))
    copy_ids = F.sequence(
        "first", F.least(F.col("first") + LANE_SEQUENCES - 1, last_copy)
    )
    token_starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    n_tokens = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    return (
        copy_chunks_df.repartition("doc_id", "first")
        .withColumn("copy", F.explode(copy_ids))
        .withColumn("token_start", F.explode(token_starts))
        .select("doc_id", "copy", "token_start", n_tokens.alias("n_tokens"))
    )


def _add_bucket_row_numbers(sequences_df: DataFrame, seed: int) -> DataFrame:
    """Add zero-based row numbers within each bucket, in pseudorandom order.

    To avoid sending a whole bucket to one task, sequences are numbered within small hash partitions
    (lanes), then offset by prefix sums over the lanes in each group and the groups in each bucket.
    The number of groups roughly equals the number of lanes per group.
    """
    key_cols = ["doc_id", "copy", "token_start", "n_tokens"]
    row_hash = F.xxhash64(F.lit(seed), *key_cols)
    lane_id = F.pmod(row_hash, "n_lanes")
    group_id = lane_id % F.ceil(F.sqrt("n_lanes"))
    lane_key = F.struct("bucket", group_id.alias("group"), lane_id.alias("own"))
    keyed_df = sequences_df.withColumn("lane", lane_key)

    n_rows = F.col("count")
    lane_counts_df = stage(keyed_df.groupBy("lane").count()).select(
        "*", "lane.bucket", "lane.group"
    )
    group_counts_df = lane_counts_df.groupBy("bucket", "group").agg(
        F.sum(n_rows).alias("count")
    )
    offset_in_bucket = (
        F.sum(n_rows).over(Window.partitionBy("bucket").orderBy("group")) - n_rows
    )
    offset_in_group = (
        F.sum(n_rows).over(Window.partitionBy("bucket", "group").orderBy("lane"))
        - n_rows
    )
    group_offsets_df = group_counts_df.select(
        "bucket", "group", offset_in_bucket.alias("base")
    )
    lane_offsets_df = lane_counts_df.join(group_offsets_df, ["bucket", "group"])
    lane_offsets_df = stage(
        lane_offsets_df.select(
            "lane", n_rows, (F.col("base") + offset_in_group).alias("lane_start")
        )
    )

    offset_in_lane = (
        F.row_number().over(Window.partitionBy("lane").orderBy(row_hash, *key_cols)) - 1
    )
    row_number = F.col("lane_start") + offset_in_lane
    return skew_aware_lookup(keyed_df, lane_offsets_df, "lane", "count").withColumn(
        "number", row_number
    )
