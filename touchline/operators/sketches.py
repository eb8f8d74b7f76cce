"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.analyses import REGULAR_GOALS_THRESHOLD, filter_regular_scorers

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A games sketch retains about 2**13 hashes: exact below that, with about 1.1% error above.
GAME_SKETCH_BITS = 13

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def estimate_goal_quantiles(
    summary: DataFrame,
    rank_error: float = 0.001,
    goals_threshold: int = REGULAR_GOALS_THRESHOLD,
) -> DataFrame:
    """Estimate quantiles of regular scorers' goal totals per height and per position in one pass."""
    accuracy = math.ceil(1 / rank_error)
    estimates = F.percentile_approx("sum_goals", list(QUANTILES.values()), accuracy)
    return (
        filter_regular_scorers(summary, goals_threshold)
        .unpivot("sum_goals", ["height", "position"], "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            F.count("*").alias("players"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def yearly_game_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a sketch of distinct games per player and ``received_at`` year.

    Theta sketches retain the smallest hashes, so unlike HyperLogLog, their estimate does not
    depend on row order or duplicates.
    """
    return (
        events.dropna(subset=["player", "id_odsp"])
        .groupBy("player", F.year("received_at").alias("year"))
        .agg(
            F.count("*").alias("event_rows"),
            # Hash the game key first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("id_odsp"), GAME_SKETCH_BITS).alias("games"),
        )
    )


def estimate_games_per_player(sketches: DataFrame) -> DataFrame:
    """Merge ``yearly_game_sketches`` per player, counting a game in several sketches only once."""
    merged_sketch = F.theta_union_agg("games", GAME_SKETCH_BITS)
    return sketches.groupBy("player").agg(
        F.sum("event_rows").alias("event_rows"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_games"),
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Return strings that make up at least ``min_support`` of a column, with their ``approx_rows``.

    Values below half of ``min_support`` are never reported, and the count error is at most an
    eighth of it. Memory use is bounded, and the per-task sketches are merged in two stages so that
    no single task has to merge them all.
    """
    num_counters = F.lit(math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_support))
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    return (
        df.dropna(subset=[column])
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("total"), sketch.alias("sketch"))
        # Grouping by a constant returns no rows on empty input, where a global merge would fail.
        .groupBy(F.lit(True))
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select("total", F.inline(top_items))
        .filter(F.col("count") >= 0.75 * min_support * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("approx_rows"))
    )
