"""Data quality checks for duplicate and missing records in the player summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.summary import player_totals

# One-word names that several players are known to share.
KNOWN_NAMESAKES = ("rafael", "rafinha")


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of ``column``, sorted by their count ``c``, descending."""
    counts = rows.groupBy(column).agg(F.count("*").alias("c"))
    return counts.filter(F.col("c") > 1).orderBy(F.desc("c"), column)


def inspect_players(
    summary: DataFrame, players: Sequence[str] = KNOWN_NAMESAKES
) -> DataFrame:
    """Return the rows for ``players``, to check whether a duplicate name is several people."""
    return summary.filter(F.col("player").isin(list(players))).orderBy("player", "id")


def unmatched_players(team_totals: DataFrame, summary: DataFrame) -> DataFrame:
    """Return event players missing from the summary, latest first; null names form one row."""
    return (
        player_totals(team_totals)
        .join(summary, "player", "left_anti")
        .select("player", "sum_goals", "max_date")
        .orderBy(F.desc("max_date"), F.desc("sum_goals"), "player")
    )


def scorer_count(players: DataFrame) -> DataFrame:
    """Return the ``head_count`` of players with a non-null name and at least one goal."""
    return head_count(
        players.filter(F.col("player").isNotNull() & (F.col("sum_goals") > 0))
    )


def unmatched_roster(roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the roster rows whose id is missing from the summary."""
    return roster.join(summary.select("id"), "id", "left_anti")


def head_count(rows: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with the column ``num_of_players``."""
    return rows.agg(F.count("*").alias("num_of_players"))
