"""Predict each side's goals in a game from the player ratings of both lineups."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import canonical_team
from touchline.models.features import pitch_line, scaled_ratings
from touchline.operators.attribution import count_applicable_links
from touchline.operators.hot_keys import join_aggregate
from touchline.operators.lineups import MINUTES_PER_GAME, compute_minutes_played
from touchline.operators.matching import Linkage
from touchline.sources.schemas import RATING_COLUMNS
from touchline.sources.scratch import stage

FIRST_TEST_DATE = "2022-08-01"

_PRIOR_GAMES = 1000
_LINEUP_KEY = ["id_odsp", "event_team"]
_NUM_POSITION_GROUPS = 4
_NUM_FEATURES = len(RATING_COLUMNS) + 2 * _NUM_POSITION_GROUPS


def expected_game_goals(
    games: DataFrame, lineups: DataFrame, roster: DataFrame, linkage: Linkage
) -> DataFrame:
    """Return ``id_odsp, side, split, goals, expected_goals`` for both sides of every game.

    Goals are additive over players and minutes, so the model is a ridge regression on the
    minutes-weighted sums of both teams' player features, plus a home/away indicator. A player is
    included only if exactly one link applies. Games on or after ``FIRST_TEST_DATE`` are held out.
    ``expected_goals`` is null if there are no training rows.
    """
    team_features = stage(
        _build_team_features(compute_minutes_played(lineups, games), roster, linkage)
    )
    zero_features = F.array_repeat(F.lit(0.0), _NUM_FEATURES + 1)
    sides = _explode_game_sides(games)
    for role in ("own", "opponent"):
        role_features = team_features.toDF("id_odsp", role, f"{role}_traits")
        sides = sides.join(role_features, ["id_odsp", role], "left")
    features = F.concat(
        F.array(F.col("side").cast("double")),
        F.coalesce("own_traits", zero_features),
        F.coalesce("opponent_traits", zero_features),
    )
    output_cols = ["id_odsp", "side", "split", "goals"]
    dataset = stage(
        sides.select(*output_cols, array_to_vector(features).alias("features"))
    )

    train = dataset.filter(F.col("split") == "train")
    n_train, min_goals, max_goals = train.agg(
        F.count("*"), F.min("goals"), F.max("goals")
    ).first()
    if min_goals == max_goals:
        return dataset.select(
            *output_cols, F.lit(min_goals).cast("double").alias("expected_goals")
        )
    # The penalty acts as a fixed prior, so regularization weakens as the training set grows.
    ridge = LinearRegression(
        labelCol="goals", regParam=_PRIOR_GAMES / n_train, solver="normal"
    )
    expected_goals = F.greatest("prediction", F.lit(0.0)).alias("expected_goals")
    return ridge.fit(train).transform(dataset).select(*output_cols, expected_goals)


def _explode_game_sides(games: DataFrame) -> DataFrame:
    def build_side(side: int, own_prefix: str, opponent_prefix: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            canonical_team(F.col(f"{own_prefix}_team")).alias("own"),
            canonical_team(F.col(f"{opponent_prefix}_team")).alias("opponent"),
            F.col(f"{own_prefix}_goals").alias("goals"),
        )

    date_split = F.when(F.col("date") >= FIRST_TEST_DATE, "test").otherwise("train")
    sides = F.array(build_side(1, "home", "away"), build_side(2, "away", "home"))
    return (
        games.select("id_odsp", "date", sides.alias("sides"))
        .distinct()
        .select("id_odsp", "date", F.inline("sides"))
        .withColumn(
            "split", F.when(F.col("goals") >= 0, date_split).otherwise("unlabelled")
        )
    )


def _build_team_features(
    minutes_played: DataFrame, roster: DataFrame, linkage: Linkage
) -> DataFrame:
    """Sum the features of each lineup's linked players, weighted by minutes played.

    The features are the ratings, the one-hot position group and its interaction with finishing.
    """
    position_flags = [
        (pitch_line(F.col("position")) == group).cast("double")
        for group in range(_NUM_POSITION_GROUPS)
    ]
    finishing = scaled_ratings()[RATING_COLUMNS.index("finishing")]
    features = F.concat(
        scaled_ratings(),
        F.array(*position_flags, *[flag * finishing for flag in position_flags]),
    )
    linked_players = count_applicable_links(linkage).join(
        roster, F.col("sole_id") == F.col("id")
    )
    linked_players = linked_players.select(
        "player", "event_team", features.alias("traits")
    )
    weight = F.least("minutes", F.lit(MINUTES_PER_GAME)) / MINUTES_PER_GAME
    sum_exprs = [f"sum(share * traits[{i}])" for i in range(_NUM_FEATURES)]
    return (
        join_aggregate(
            minutes_played.withColumn("share", weight),
            linked_players,
            ["player", "event_team"],
            "inner",
        )
        .groupBy(_LINEUP_KEY)
        .agg(F.expr(f"array(1d, {', '.join(sum_exprs)})").alias("traits"))
    )
