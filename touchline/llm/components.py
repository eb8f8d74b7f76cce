"""Distributed connected components for graphs too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn every component into a star around its smallest node, without ever increasing
the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.lookups import skew_aware_lookup
from touchline.sources.scratch import keeps_only_result, stage


@keeps_only_result
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its component's minimum, ``root``."""
    edges = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    edges = stage(edges.filter(F.col("node") != F.col("root")).distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        joined_df = skew_aware_lookup(
            edges, min_neighbours.withColumnRenamed("node", "root"), "root", "degree"
        )
        unconverged_df = joined_df.filter(F.col("lowest").isNotNull()).select("node")
        if unconverged_df.union(
            min_neighbours.filter(F.col("n_lower") > 1).select("node")
        ).isEmpty():
            return edges
        large_star = joined_df.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        edges = _small_star(stage(large_star))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with smaller neighbours, return their minimum, their count and its degree."""
    endpoints = edges.unionByName(
        edges.select(F.col("root").alias("node")), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"),
        F.count("root").alias("n_lower"),
        F.count("*").alias("degree"),
    )
    return stage(node_stats.filter(F.col("n_lower") > 0))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_aware_lookup(edges, _find_min_neighbours(edges), "node", "degree")
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return stage(
        joined_df.select(
            new_node.alias("node"), F.col("lowest").alias("root")
        ).distinct()
    )
