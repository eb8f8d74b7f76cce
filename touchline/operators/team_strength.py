"""Team attack and defence ratings, adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import join_aggregate
from touchline.sources.scratch import stage

_ITERATIONS_PER_STAGING = 3


def compute_team_strength(games: DataFrame, sweeps: int = 10) -> DataFrame:
    """Compute ratings for every team; 1 is average, and a lower ``defence`` is better.

    Expected goals are modelled as mean goals * team attack * opponent defence. Each of the
    ``sweeps`` iterations solves for the attack ratings and then the defence ratings. Every team gets
    one extra average game as a prior, which stabilizes the ratings of teams with few games.
    """
    matchups = stage(_aggregate_matchups(games))
    mean_goals = matchups.agg(F.try_divide(F.sum("scored"), F.sum("games"))).first()[0]
    teams = matchups.groupBy("team").agg(F.sum("games").alias("num_of_games"))

    def compute_ratings(goals_col: str, opponent_ratings: DataFrame) -> DataFrame:
        expected_goals = mean_goals * (1 + F.sum(F.col("games") * F.col("rating")))
        return (
            join_aggregate(
                matchups,
                opponent_ratings.withColumnRenamed("team", "opponent"),
                "opponent",
                "inner",
            )
            .groupBy("team")
            .agg(((F.sum(goals_col) + mean_goals) / expected_goals).alias("rating"))
        )

    attack = defence = teams.select("team", F.lit(1.0).alias("rating"))
    for iteration in range(1, sweeps + 1) if mean_goals else ():
        attack = compute_ratings("scored", defence)
        if iteration == sweeps or iteration % _ITERATIONS_PER_STAGING == 0:
            attack = stage(attack)
        defence = compute_ratings("conceded", attack)
    return teams.join(attack.withColumnRenamed("rating", "attack"), "team").join(
        defence.withColumnRenamed("rating", "defence"), "team"
    )


def _aggregate_matchups(games: DataFrame) -> DataFrame:
    """Aggregate games, goals scored and goals conceded per team and opponent over valid games."""

    def build_team_result(team_side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"{team_side}_team").alias("team"),
            F.col(f"{opponent_side}_team").alias("opponent"),
            F.col(f"{team_side}_goals").alias("scored"),
            F.col(f"{opponent_side}_goals").alias("conceded"),
        )

    return (
        games.select("id_odsp", "home_team", "away_team", "home_goals", "away_goals")
        .filter("home_team <> away_team AND home_goals >= 0 AND away_goals >= 0")
        .distinct()
        .select(
            F.inline(
                F.array(
                    build_team_result("home", "away"), build_team_result("away", "home")
                )
            )
        )
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum("scored").alias("scored"),
            F.sum("conceded").alias("conceded"),
        )
    )
