"""Player timelines: season totals, per-game scoring form and team spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import sequences
from touchline.operators.attribution import expand_by_link
from touchline.operators.matching import Linkage, link
from touchline.operators.summary import (
    appearances,
    compute_link_totals,
    team_totals,
    with_game_columns,
)
from touchline.sources.scratch import truncate_lineage


def summarize_by_season(
    events: DataFrame, games: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each link's goals and games per season, with the season-over-season change in goals."""
    totals = truncate_lineage(team_totals(events, games, by=["season"]))
    season_totals = compute_link_totals(
        link(totals, roster).scoped_links, totals, by=["season"]
    )
    previous_season_window = (
        Window.partitionBy("player", "id")
        .orderBy(F.col("season").cast("long"))
        .rangeBetween(-1, -1)
    )
    goal_change = F.col("sum_goals") - F.max("sum_goals").over(previous_season_window)
    return season_totals.select(
        "player",
        "id",
        "season",
        "sum_goals",
        "num_of_games",
        F.when(F.col("season").isNotNull(), goal_change).alias("goal_change"),
    )


def compute_scoring_form(
    events: DataFrame, games: DataFrame, linkage: Linkage
) -> DataFrame:
    """Number each link's dated games and compute per-game, rolling five-game and cumulative goals."""
    goals = F.zeroifnull(F.col("is_goal") * F.col("listings")).alias("goals")
    dated_appearances = _with_game_date(appearances(events), games)
    goals_per_game = (
        expand_by_link(
            dated_appearances.select("player", "event_team", "id_odsp", "date", goals),
            linkage,
        )
        .groupBy("player", "id", "id_odsp", "date")
        .agg(F.sum("goals").alias("goals"))
    )
    running_totals = sequences.with_running_totals(
        goals_per_game, ["id", "player"], ["date", "id_odsp"], F.col("goals"), recent=5
    )
    return running_totals.select(
        "player",
        "id",
        "id_odsp",
        "date",
        F.col("row_no").alias("game_no"),
        "goals",
        F.col("recent_total").alias("goals_last_five"),
        F.col("total").alias("goals_to_date"),
    )


def find_team_spells(events: DataFrame, games: DataFrame) -> DataFrame:
    """Return each player name's runs of consecutive games for the same team (gaps and islands).

    A transfer appears as two long spells, and a name shared by several people as many short ones.
    """
    dated_appearances = _with_game_date(
        events.select("id_odsp", "player", "event_team").dropna().distinct(), games
    )
    spells = sequences.runs(
        dated_appearances.drop("listings"),
        ["player"],
        ["date", "id_odsp", "event_team"],
        "event_team",
    )
    return spells.select(
        "player",
        F.col("run_no").alias("spell_no"),
        F.col("event_team").alias("team"),
        F.col("first").alias("first_date"),
        F.col("last").alias("last_date"),
        F.col("length").alias("appearances"),
    )


def _with_game_date(df: DataFrame, games: DataFrame) -> DataFrame:
    return with_game_columns(df, games.dropna(subset=["date"]), "date", how="inner")
