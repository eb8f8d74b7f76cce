"""Standard reports on the player summary: five analyses and eight audits.

If ``data_dir`` points to a saved build, each job reads the saved summary. If it points to raw
tables, each job rebuilds the summary; use ``run_all_reports`` to build it once for all thirteen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import analyses, audits
from touchline.operators.analyses import (
    REGULAR_GAMES_THRESHOLD,
    REGULAR_GOALS_THRESHOLD,
    TALL_HEIGHT,
    TOP_POSITIONS,
)
from touchline.operators.report_run import publish_reports
from touchline.plans.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def median_goals_by_height(
    spark: SparkSession, data_dir: str, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Compute the median goal total per height for players with more than ``above`` goals."""
    return analyses.median_goals_by_height(Dataset(spark, data_dir).summary.rows, above)


def goals_at_height(
    spark: SparkSession,
    data_dir: str,
    height: str = TALL_HEIGHT,
    above: int = REGULAR_GOALS_THRESHOLD,
) -> DataFrame:
    """Return goal totals over ``above`` for players of the given height, as histogram input."""
    return analyses.goals_at_height(
        Dataset(spark, data_dir).summary.rows, height, above
    )


def top_positions(
    spark: SparkSession,
    data_dir: str,
    count: int = TOP_POSITIONS,
    above: int = REGULAR_GOALS_THRESHOLD,
) -> DataFrame:
    """Return the top positions by median goals among players with more than ``above`` goals."""
    return analyses.top_positions(Dataset(spark, data_dir).summary.rows, count, above)


def goals_per_game(
    spark: SparkSession, data_dir: str, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Rank players with more than ``above`` games by goals per game."""
    return analyses.goals_per_game(Dataset(spark, data_dir).summary.rows, above)


def club_goals_per_game(
    spark: SparkSession, data_dir: str, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Rank clubs by the summed goals per game of their players with more than ``above`` games."""
    return analyses.club_goals_per_game(Dataset(spark, data_dir).summary.rows, above)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster ids linked to more than one event player."""
    return audits.repeated_values(Dataset(spark, data_dir).summary.rows, "id")


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event players linked to more than one roster id."""
    return audits.repeated_values(Dataset(spark, data_dir).summary.rows, "player")


def inspect_players(
    spark: SparkSession, data_dir: str, players: Sequence[str] = audits.KNOWN_NAMESAKES
) -> DataFrame:
    """Return full summary rows for ``players``, to check whether a name covers several people."""
    return audits.inspect_players(Dataset(spark, data_dir).summary.rows, players)


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event players missing from the summary and their goals, most recently active first."""
    summary = Dataset(spark, data_dir).summary
    return audits.unmatched_players(summary.team_totals, summary.rows)


def matched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summary rows, without deduplicating by player or id."""
    return audits.head_count(Dataset(spark, data_dir).summary.rows)


def unmatched_scorer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event players who scored but are missing from the summary."""
    return audits.scorer_count(unmatched_players(spark, data_dir))


def unmatched_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared roster rows that are missing from the summary."""
    dataset = Dataset(spark, data_dir)
    return audits.unmatched_roster(dataset.roster, dataset.summary.rows)


def unmatched_roster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster ids that are missing from the summary."""
    return audits.head_count(unmatched_roster(spark, data_dir))


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the summary once, publish all reports from it, and return each report's row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    warehouse.save("player_summary", dataset.summary.rows)
    return publish_reports(warehouse, dataset.summary.team_totals, dataset.roster)
