"""Jobs that analyze goal scoring by player attribute, over time and by team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import analyses, attribution, lineups, timelines
from touchline.operators.team_strength import compute_team_strength
from touchline.plans.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def skill_goal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each skill rating and numeric attribute with total goals and goals per game."""
    return analyses.compute_skill_goal_correlations(
        Dataset(spark, data_dir).summary.rows
    )


def goals_by_skill_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring statistics by ten-point band for each of the 34 skill ratings."""
    return analyses.goals_by_skill_band(Dataset(spark, data_dir).summary.rows)


def goal_histogram_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of goal totals for each height, with a bin width of five."""
    return analyses.goal_histogram_by_height(Dataset(spark, data_dir).summary.rows)


def goals_by_position_and_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals by position and height, jointly and separately, to isolate each effect."""
    return analyses.goals_by_position_and_height(Dataset(spark, data_dir).summary.rows)


def best_value_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five regular scorers with the lowest wage per goal for each position."""
    return analyses.rank_best_value_scorers(Dataset(spark, data_dir).summary.rows)


def goals_per_ninety(
    spark: SparkSession, data_dir: str, above: int = analyses.REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Rank linked players by goals per 90 minutes, using minutes played from ``lineups``."""
    dataset = Dataset(spark, data_dir)
    lineups_df = dataset.table("lineups")
    return lineups.goals_per_ninety(
        dataset.events, dataset.games, lineups_df, dataset.linkage, above
    )


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player by season, including the season-over-season change in goals."""
    dataset = Dataset(spark, data_dir)
    return timelines.summarize_by_season(dataset.events, dataset.games, dataset.roster)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three scorers per league and season, after deduplication and corrections."""
    dataset = Dataset(spark, data_dir)
    raw_roster_df = dataset.table("roster")
    return attribution.rank_season_top_scorers(
        dataset.events, dataset.games, dataset.linkage, raw_roster_df
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event player's spells with teams, to help detect transfers and shared names."""
    dataset = Dataset(spark, data_dir)
    return timelines.find_team_spells(dataset.events, dataset.games)


def rolling_scoring_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and cumulative goal totals for each linked player and game."""
    dataset = Dataset(spark, data_dir)
    return timelines.compute_scoring_form(
        dataset.events, dataset.games, dataset.linkage
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's attack and defence, adjusting for opponents unlike raw goals per game."""
    return compute_team_strength(Dataset(spark, data_dir).games)


def events_with_roster_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the roster id to each event and publish the result as a table partitioned by season."""
    dataset = Dataset(spark, data_dir)
    attributed_df = attribution.attribute_events(
        dataset.events, dataset.games, dataset.linkage
    )
    return Warehouse(spark, output).publish(
        "events_with_roster_ids", attributed_df, ["season"]
    )
