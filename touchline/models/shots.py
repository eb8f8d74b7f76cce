"""Expected goals (xG) model: predict the probability that a shot results in a goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.features import scaled, with_probability
from touchline.operators.attribution import (
    count_applicable_links,
    join_on_player_and_team,
)
from touchline.operators.matching import Linkage
from touchline.operators.quality import current_events
from touchline.sources.scratch import stage

SHOT_CONTEXT_COLUMNS = ("shot_zone", "struck_with", "situation", "side")
SHOOTING_RATINGS = (
    "finishing",
    "headingaccuracy",
    "volleys",
    "shotpower",
    "longshots",
    "positioning",
    "penalties",
    "composure",
)


def score_shots(
    events: DataFrame,
    roster: DataFrame,
    linkage: Linkage,
    test_from: str = "2022-08-01",
) -> DataFrame:
    """Return the latest version of every attempt with its ``split`` and ``goal_probability``.

    The model is trained on attempts before ``test_from``. The features are the shot context and,
    where exactly one link (``sole_id``) identifies the shooter, the shooter's ratings.
    """
    attempts = current_events(
        events,
        (F.col("event_type") == "attempt") & F.col("is_goal").isin(0, 1),
        ["event_ts", "player", "event_team", "is_goal", *SHOT_CONTEXT_COLUMNS],
    )
    ratings = roster.select(
        F.col("id").alias("sole_id"),
        F.lit(True).alias("shooter_known"),
        *[scaled(F.col(name)).alias(name) for name in SHOOTING_RATINGS],
    )
    shooters = count_applicable_links(linkage).drop("applying").join(ratings, "sole_id")
    is_test = F.col("event_ts") >= F.lit(test_from).cast("timestamp_ntz")
    shots = join_on_player_and_team(attempts, shooters).withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "side": F.col("side").cast("string"),
        }
    )
    feature_cols = [*SHOT_CONTEXT_COLUMNS, "shooter_known", *SHOOTING_RATINGS]
    scored = with_probability(stage(shots), feature_cols, "is_goal", "goal_probability")
    return scored.select("id_event", "sole_id", "split", "is_goal", "goal_probability")


def goals_above_expected(shots: DataFrame) -> DataFrame:
    """Compare actual and expected goals for each identified shooter in ``score_shots`` output.

    ``surprise`` is the z-score of the difference. A value beyond about 2 is unlikely to be due to
    chance and may indicate stale ratings or an incorrect link.
    """
    probability = F.col("goal_probability")
    residual = F.sum("is_goal") - F.sum(probability)
    return (
        shots.dropna(subset=["sole_id"])
        .groupBy(F.col("sole_id").alias("id"))
        .agg(
            F.count("*").alias("attempts"),
            F.sum("is_goal").alias("goals"),
            F.sum(probability).alias("expected_goals"),
            F.try_divide(
                residual, F.sqrt(F.sum(probability * (1 - probability)))
            ).alias("surprise"),
        )
    )
