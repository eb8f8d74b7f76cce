"""Two strategies for enriching each record with values from the records that share its key.

The matching rules are written once against ``KeyGroups``. Normal-sized name families use the
cheaper window strategy, and the few very large ones use the skew-resistant join strategy.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import join_aggregate
from touchline.sources.scratch import stage


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


class KeyGroups(Protocol):
    """Per-key operations that take SQL expressions. Results for null keys are undefined."""

    def aggregate(self, rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
        """Add the named aggregates to each row, computed over all rows with the same key."""

    def pair(self, rows: DataFrame, key: str, condition: str, offer: str) -> DataFrame:
        """Repeat each row matching ``condition`` per distinct non-null ``offer`` for its key."""


class WindowKeyGroups:
    """Uses windows over rows partitioned by ``family``, so all steps share a single shuffle."""

    def aggregate(self, rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
        over_clause = f"OVER (PARTITION BY family, {key})"
        return with_sql_columns(
            rows, **{name: f"{sql} {over_clause}" for name, sql in aggregates.items()}
        )

    def pair(self, rows: DataFrame, key: str, condition: str, offer: str) -> DataFrame:
        # A window would copy the full set of offers to every row, even those failing the condition.
        rows = with_sql_columns(
            rows.drop("offer"), asks=f"coalesce({condition}, false)", offered=offer
        )
        record_struct = (
            f"struct({', '.join(f'`{name}`' for name in rows.columns[:-2])})"
        )
        grouped = rows.groupBy("family", key).agg(
            F.expr(f"collect_list({record_struct}) FILTER (WHERE asks)").alias(
                "askers"
            ),
            F.expr(f"collect_list({record_struct}) FILTER (WHERE NOT asks)").alias(
                "others"
            ),
            F.collect_set("offered").alias("offers"),
        )
        subset_structs = "struct(askers AS records, offers), struct(others AS records, NULL AS offers)"
        return (
            grouped.selectExpr("family", f"inline(array({subset_structs}))")
            .selectExpr("family", "offers", "explode(records) AS record")
            .select(
                "family", F.col("record").dropFields("family").alias("record"), "offers"
            )
            .selectExpr("family", "record.*", "explode_outer(offers) AS offer")
        )


class JoinKeyGroups:
    """Uses partial aggregation and joins back, so no task has to hold all rows of a key."""

    def aggregate(self, rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
        rows = stage(rows)
        agg_exprs = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
        return join_aggregate(
            rows.drop(*aggregates), rows.groupBy(key).agg(*agg_exprs), key
        )

    def pair(self, rows: DataFrame, key: str, condition: str, offer: str) -> DataFrame:
        rows = stage(rows)
        offers = (
            rows.selectExpr(f"{key} AS asked", f"{offer} AS offer").dropna().distinct()
        )
        with_join_key = with_sql_columns(
            rows.drop("offer"), asked=f"if({condition}, {key}, NULL)"
        )
        return join_aggregate(with_join_key, offers, "asked").drop("asked")
