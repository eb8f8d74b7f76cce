"""A lookup join that handles key skew by broadcasting the hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 50_000


def skew_aware_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, weight: str
) -> DataFrame:
    """Null-safe left join of ``rows`` to ``lookup_df``, which must have one narrow row per key.

    The top ``HEAVY_KEYS`` keys by ``weight`` are broadcast, so their rows are not shuffled. Every
    other key has less than ``1 / HEAVY_KEYS`` of the total weight and is safe to shuffle.
    Both inputs may be scanned twice, so they should be cheap to read.
    """
    lookup_df = lookup_df.withColumnRenamed(key, "table_key")
    join_condition = F.col(key).eqNullSafe(F.col("table_key"))
    if lookup_df.count() <= HEAVY_KEYS:
        return rows.join(F.broadcast(lookup_df), join_condition, "left").drop(
            "table_key"
        )
    hot_lookup = F.broadcast(
        lookup_df.orderBy(F.desc(weight), "table_key").limit(HEAVY_KEYS)
    )
    cold_rows = rows.join(hot_lookup, join_condition, "anti").join(
        lookup_df, join_condition, "left"
    )
    return (
        rows.join(hot_lookup, join_condition).unionByName(cold_rows).drop("table_key")
    )
