"""Skew-resistant DataFrame operations for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.scratch import stage

# A key with more output rows than this is salted, if it is among the ``MAX_HOT_KEYS`` largest.
HOT_ROWS = 50_000
MAX_HOT_KEYS = 10_000

_ROWS_PER_LANE = 5_000


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by the join key, instead of using a window on that key.

    Spark splits a hot key across tasks only if both sides of the join come directly from a shuffle.
    An aggregate is already partitioned by its key, so it would not be shuffled. Wrapping the key in
    ``greatest`` preserves its value but hides that partitioning from the planner.
    """
    join_cols = [on] if isinstance(on, str) else on
    return rows.join(
        aggregate_df.withColumns({name: F.greatest(name, name) for name in join_cols}),
        join_cols,
        how,
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, salting hot keys across tasks.

    Spark detects skew from compressed input size, so it misses both heavily duplicated rows and
    keys with a high join fan-out. Here each key gets salt buckets in proportion to its estimated
    output rows, and each row is assigned to one by its salt column ``lot``. ``other`` is read
    twice, and so is ``rows`` unless ``sizes`` provides its ``count`` per key.
    """
    join_key = F.struct(*on)
    num_partitions = get_partition_count(rows)
    sizes = rows.groupBy(*on).count() if sizes is None else sizes
    salt_counts = _compute_hot_key_salt_counts(sizes, other, on, 4 * num_partitions)
    rows = rows.withColumn("join_key", join_key)
    other = other.withColumn("join_key", join_key).drop(*on)
    if salt_counts.isEmpty():
        return rows.join(other, "join_key", how).drop("join_key")

    def repartition_by_salt(df: DataFrame, salt_bucket: Column) -> DataFrame:
        with_counts = df.join(F.broadcast(salt_counts), "join_key", "left").fillna(
            {"lanes": 1}
        )
        return (
            with_counts.withColumn("lane", salt_bucket)
            .drop("lanes")
            .repartition(num_partitions, "join_key", "lane")
        )

    rows = repartition_by_salt(rows, F.pmod("lot", "lanes"))
    other = repartition_by_salt(
        other, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return rows.join(other, ["join_key", "lane"], how).drop("join_key", "lane")


def with_salt(source_df: DataFrame) -> DataFrame:
    """Add a salt column ``lot`` that differs even between duplicate rows.

    The salt is deterministic across task retries as long as it is added before any shuffle.
    """
    return source_df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))


def split_by_key_size(
    rows: DataFrame, key: str | list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys with at most ``max_rows`` rows, and those of larger keys or None.

    ``rows`` is read several times, so it should be cheap to read.
    """
    large_keys = rows.groupBy(key).count().filter(F.col("count") > max_rows)
    if large_keys.isEmpty():
        return rows, None
    large_keys = stage(large_keys)
    return tuple(
        rows.join(large_keys, key, how).select(rows.columns) for how in ("anti", "semi")
    )


def get_latest_records(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``version`` for each key; a null version is the oldest.

    Partial aggregation deduplicates within each task, so bulk duplicates never reach the shuffle.
    """
    values = F.struct(*[name for name in rows.columns if name not in key])
    latest = rows.groupBy(*key).agg(
        F.max_by(values, F.struct(*version)).alias("newest")
    )
    return latest.select(*key, "newest.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Keep the top ``places`` rows of each group, with their rank in the column ``place``.

    Spark applies the limit within each task before the shuffle, regardless of group size.
    """
    window = Window.partitionBy(*key).orderBy(*order_by)
    rank = (F.rank() if keep_ties else F.row_number()).over(window)
    return rows.withColumn("place", rank).filter(F.col("place") <= places)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition evenly across all cores, ahead of a step that is expensive for its input size."""
    return rows.repartition(get_partition_count(rows))


def get_partition_count(rows: DataFrame) -> int:
    """Return a partition count that uses all cores.

    Without an explicit count, Spark coalesces partitions by their size in bytes.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def _compute_hot_key_salt_counts(
    sizes: DataFrame, other: DataFrame, on: Sequence[str], max_buckets: int
) -> DataFrame:
    both_sides = sizes.select(*on, "count").unionByName(
        other.select(*on), allowMissingColumns=True
    )
    left_count = F.sum("count")
    fan_out = F.greatest(F.count_if(F.isnull("count")), F.lit(1.0))
    key_stats = both_sides.groupBy(*on).agg(
        left_count.alias("own"), (left_count * fan_out).alias("yields")
    )
    hot_keys = (
        key_stats.filter(F.col("yields") > HOT_ROWS)
        .orderBy(F.desc("yields"))
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.least(
        F.ceil(F.col("yields") / _ROWS_PER_LANE), "own", F.lit(max_buckets)
    )
    hot_keys = hot_keys.select(
        F.struct(*on).alias("join_key"), num_buckets.alias("lanes")
    )
    return sizes.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
