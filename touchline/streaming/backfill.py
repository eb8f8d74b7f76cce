"""Replay historical data through a streaming job, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.scratch import new_scratch_path

DEFAULT_NUM_DELIVERIES = 3


def catch_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def backfill(
    job: Callable[..., DataStreamWriter],
    *source_dfs: DataFrame,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay stored tables through ``job`` as streams, in batches ordered by ``received_at``.

    The job restarts from its checkpoint for each batch, as a scheduled job would.
    """
    spark = source_dfs[0].sparkSession
    landing_dirs = [new_scratch_path(spark, "inbox") for _ in source_dfs]
    for batch_filter in even_spans(source_dfs[0], F.col("received_at"), deliveries):
        streams = []
        for source_df, landing_dir in zip(source_dfs, landing_dirs):
            source_df.filter(batch_filter).write.mode("append").parquet(landing_dir)
            streams.append(
                spark.readStream.schema(source_df.schema).parquet(landing_dir)
            )
        catch_up(job(*streams))


def even_spans(rows: DataFrame, value: Column, count: int) -> list[Column]:
    """Return predicates that split ``rows`` into at most ``count`` ascending quantile ranges.

    ``value`` must be a non-null numeric or timestamp column.
    """
    probabilities = [i / count for i in range(1, count + 1)]
    quantiles_df = rows.agg(
        F.percentile_approx(value, probabilities, 100).alias("cuts")
    )
    value_type = quantiles_df.schema["cuts"].dataType.elementType
    # Collect the bounds as strings, since Python would interpret a naive timestamp as local time.
    bound_strings = (
        quantiles_df.select(F.array_distinct("cuts").cast("array<string>")).first()[0]
        or []
    )
    bounds = [F.lit(bound_str).cast(value_type) for bound_str in bound_strings[:-1]]
    cumulative_filters = [
        F.lit(False),
        *[value <= bound for bound in bounds],
        F.lit(True),
    ]
    return [~previous & current for previous, current in pairwise(cumulative_filters)]
