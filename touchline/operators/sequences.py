"""Skew-tolerant window computations over the ordered rows of each key.

Regular keys use a plain window. For a hot key, such as a name that accounts for a third of the log,
that would sort all of its rows in a single task, so they are first split into *slices*: evenly
sized range partitions on the key and ordering columns. Windows then run within each slice, and the
state carried between a key's slices is computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.hot_keys import split_by_key_size
from touchline.sources.scratch import truncate_lineage, stage

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SliceConfig:
    """Split keys with more than ``above_rows`` rows into ``slices``; by default Spark picks the count."""

    above_rows: int = 200_000
    slices: int | None = None

    def apply(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        compute_slices: Step,
        merge_slices: Step,
    ) -> DataFrame:
        """Run ``compute_slices`` per key and ``slice``, then ``merge_slices`` on hot key results."""
        regular_df, hot_df = split_by_key_size(
            stage(df), list(key_cols), self.above_rows
        )
        result = compute_slices(regular_df.withColumn("slice", F.lit(0))).drop("slice")
        if hot_df is None:
            return result
        partition_args = [self.slices] if self.slices else []
        partitioned_df = hot_df.repartitionByRange(
            *partition_args, *key_cols, *order_cols
        )
        # Range bounds are resampled in every job, so checkpoint to keep the slices stable.
        partial_results = truncate_lineage(
            compute_slices(partitioned_df.withColumn("slice", F.spark_partition_id()))
        )
        return result.unionByName(merge_slices(partial_results).select(result.columns))


def with_running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    recent: int = 1,
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Add ``row_no``, the cumulative ``total`` of ``value``, and its rolling ``recent_total``.

    ``recent_total`` covers the last ``recent`` rows, including the current one. ``order_cols`` must
    be unique within a key, ``value`` must be an integer, and neither key nor value may be null.
    """
    value = value.cast("long")
    slice_window = Window.partitionBy(*key_cols, "slice").orderBy(*order_cols)
    key_window = Window.partitionBy(*key_cols).orderBy("slice")

    def compute_slices(sliced_df: DataFrame) -> DataFrame:
        recent_values = F.array(
            *[F.lag(value, offset).over(slice_window) for offset in range(recent)]
        )
        return sliced_df.withColumns(
            {
                "row_no": F.row_number().over(slice_window).cast("long"),
                "total": F.sum(value).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "recent_total": F.sum(value).over(
                    slice_window.rowsBetween(1 - recent, 0)
                ),
                "closing_values": F.when(
                    F.lead(value).over(slice_window).isNull(), recent_values
                ),
            }
        )

    def merge_slices(partial_results: DataFrame) -> DataFrame:
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_values = F.collect_list("closing_values").over(
            key_window.rowsBetween(-recent, -1)
        )
        slice_offsets = partial_results.filter(
            F.col("closing_values").isNotNull()
        ).select(
            *key_cols,
            "slice",
            F.sum("row_no").over(preceding_window).alias("rows_before"),
            F.sum("total").over(preceding_window).alias("total_before"),
            F.array_compact(F.flatten(F.reverse(preceding_values))).alias(
                "values_before"
            ),
        )
        num_missing_rows = F.greatest(recent - F.col("row_no"), F.lit(0)).cast("int")
        recent_total_offset = F.aggregate(
            F.slice("values_before", 1, num_missing_rows),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return _join_slice_offsets(
            partial_results, slice_offsets.filter(F.col("rows_before") > 0), key_cols
        ).withColumns(
            {
                "row_no": F.col("row_no") + F.zeroifnull("rows_before"),
                "total": F.col("total") + F.zeroifnull("total_before"),
                "recent_total": F.col("recent_total")
                + F.zeroifnull(recent_total_offset),
            }
        )

    return slicing.apply(df, key_cols, order_cols, compute_slices, merge_slices).drop(
        "closing_values"
    )


def with_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each key."""
    return with_running_totals(
        df, key_cols, order_cols, F.lit(0), slicing=slicing
    ).drop("total", "recent_total")


def runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    label_col: str,
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same label (gaps and islands).

    ``run_no`` numbers a key's runs from 1, ``length`` is the row count, and ``first`` and ``last``
    are the bounds of the first column in ``order_cols``. Key and label must not be null.
    """
    slice_window = Window.partitionBy(*key_cols, "slice").orderBy(*order_cols)
    key_window = Window.partitionBy(*key_cols).orderBy("slice")

    def compute_slices(sliced_df: DataFrame) -> DataFrame:
        cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            sliced_df.withColumn(
                "changes",
                ~F.col(label_col).eqNullSafe(F.lag(label_col).over(slice_window)),
            )
            .withColumn("run_no", F.count_if("changes").over(cumulative_window))
            .groupBy(*key_cols, "slice", "run_no", label_col)
            .agg(
                F.min(order_cols[0]).alias("first"),
                F.max(order_cols[0]).alias("last"),
                F.count("*").alias("length"),
            )
        )

    def merge_slices(partial_results: DataFrame) -> DataFrame:
        continues_run = (
            F.col("opens_with")
            .eqNullSafe(F.lag("closes_with").over(key_window))
            .cast("int")
        )
        cumulative_runs = F.sum(F.col("runs") - F.col("continues")).over(key_window)
        slice_offsets = (
            partial_results.groupBy(*key_cols, "slice")
            .agg(
                F.max("run_no").alias("runs"),
                F.min_by(label_col, "run_no").alias("opens_with"),
                F.max_by(label_col, "run_no").alias("closes_with"),
            )
            .withColumn("continues", continues_run)
            .select(
                *key_cols,
                "slice",
                (cumulative_runs - F.col("runs")).alias("runs_before"),
            )
        )
        return (
            _join_slice_offsets(
                partial_results,
                slice_offsets.filter(F.col("runs_before") > 0),
                key_cols,
            )
            .withColumn("run_no", F.col("run_no") + F.zeroifnull("runs_before"))
            .groupBy(*key_cols, "run_no", label_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("length").alias("length"),
            )
        )

    return slicing.apply(df, key_cols, order_cols, compute_slices, merge_slices)


def _join_slice_offsets(
    partial_results: DataFrame, slice_offsets: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only a slice's first key can start earlier, so it has at most one offset row.
    return partial_results.join(
        F.broadcast(slice_offsets), [*key_cols, "slice"], "left"
    )
