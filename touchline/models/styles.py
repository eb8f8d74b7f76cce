"""Analyze player ratings with k-means (playing styles) and PCA (skill components)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.features import SEED
from touchline.operators.analyses import pooled_goal_rate
from touchline.operators.similar_players import build_rating_vectors
from touchline.sources.schemas import RATING_COLUMNS
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df


def cluster_playing_styles(
    roster: DataFrame, summary: DataFrame, n_clusters: int = 8
) -> DataFrame:
    """Assign each player with complete ratings a ``style`` by running k-means on the ratings.

    ``distance`` is the Euclidean distance to the cluster centroid, and ``style_rate`` is the
    cluster's pooled goals per game.
    """
    vectors = stage(_with_features(roster))
    if _has_rating_variance(vectors):
        # The block solver fails when there are fewer distinct players than clusters.
        k_means = KMeans(
            k=n_clusters, predictionCol="style", tol=0.1, seed=SEED, solver="row"
        )
        clustered = k_means.fit(vectors).transform(vectors)
    else:
        clustered = vectors.withColumn("style", F.lit(0))

    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = clustered.groupBy("style").agg(centroid.alias("centre"))
    rates = (
        clustered.join(summary, "id")
        .groupBy("style")
        .agg(pooled_goal_rate().alias("style_rate"))
    )
    squared_diffs = F.zip_with(
        "ratings", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Small enough to broadcast: one row per style.
    style_stats = F.broadcast(centroids.join(rates, "style", "left"))
    return clustered.join(style_stats, "style").select(
        "id", "style", distance.alias("distance"), "style_rate"
    )


def skill_components(roster: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the top principal components of the unscaled ratings, as a ``loading`` per skill.

    Each component's sign is chosen so that its largest absolute loading is positive. The result is
    empty if the ratings have no variance.
    """
    vectors = _with_features(roster)
    rows = []
    if _has_rating_variance(vectors):
        model = PCA(k=n_components, inputCol="features").fit(vectors)
        axes = zip(model.pc.toArray().T, model.explainedVariance.toArray().tolist())
        for component, (axis, variance_ratio) in enumerate(axes, 1):
            loadings = axis * np.sign(axis[np.abs(axis).argmax()])
            rows += [
                (component, *pair, variance_ratio)
                for pair in zip(RATING_COLUMNS, loadings.tolist())
            ]
    schema = "component int, skill string, loading double, variance_share double"
    return create_literal_df(roster.sparkSession, rows, schema)


def _with_features(roster: DataFrame) -> DataFrame:
    return build_rating_vectors(roster).withColumn(
        "features", array_to_vector(F.col("ratings"))
    )


def _has_rating_variance(vectors: DataFrame) -> bool:
    """Return whether there are at least two distinct rating vectors, as needed to fit a model."""
    return bool(vectors.agg(F.min("ratings") != F.max("ratings")).first()[0])
