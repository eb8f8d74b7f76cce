"""Approximate jobs that trade a small, known error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import sketches
from touchline.operators.similar_names import find_similar_names
from touchline.operators.similar_players import similar_players
from touchline.plans.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of regular scorers' goals, by height and by position."""
    return sketches.estimate_goal_quantiles(Dataset(spark, data_dir).summary.rows)


def approx_games_per_player(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct games per event player from sketches saved as ``yearly_game_sketches``."""
    yearly_sketches = sketches.yearly_game_sketches(Dataset(spark, data_dir).events)
    saved_sketches = Warehouse(spark, output).publish(
        "yearly_game_sketches", yearly_sketches
    )
    return sketches.estimate_games_per_player(saved_sketches)


def approx_frequent_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find last names that appear in at least 1 in 500 events and so skew name matching."""
    return sketches.find_frequent_values(Dataset(spark, data_dir).events, "last_name")


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of event and roster names, linked or not, with at least 60% trigram similarity."""
    dataset = Dataset(spark, data_dir)
    return find_similar_names(dataset.events, dataset.roster)


def approx_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each roster player's five nearest neighbors by ratings."""
    return similar_players(Dataset(spark, data_dir).table("roster"))
