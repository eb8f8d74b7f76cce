"""Predict goals per game from roster attributes, including for players without goal data."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.features import pitch_line, scaled_ratings, with_scoring_rate
from touchline.sources.scratch import stage


def predict_goal_rates(roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Return ``id, split, actual_rate, predicted_rate`` for every roster id.

    Goals are counts, so the model is a Poisson regression on ratings and position, with each player
    weighted by their number of games. The prediction is null if there are no training rows.
    """
    features = F.array_append(scaled_ratings(), pitch_line(F.col("position")))
    players = stage(
        with_scoring_rate(roster, summary).select(
            "id",
            "split",
            "actual_rate",
            "games",
            array_to_vector(features).alias("features"),
        )
    )
    train = players.filter(F.col("split") == "train")
    if train.isEmpty():
        predictions = players.withColumn("prediction", F.lit(None).cast("double"))
    else:
        regression = GeneralizedLinearRegression(
            family="poisson", weightCol="games", regParam=0.01, tol=1e-3
        )
        model = regression.fit(
            train.withColumn("label", F.greatest("actual_rate", F.lit(0.0)))
        )
        predictions = model.transform(players)
    return predictions.selectExpr(
        "id", "split", "actual_rate", "prediction AS predicted_rate"
    )
