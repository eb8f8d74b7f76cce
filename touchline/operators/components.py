"""Distributed connected components for graphs that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import keeps_only_result, stage


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, ignoring self-loops.

    Uses randomized contraction: each iteration maps every node to the lowest-hash node among itself
    and its neighbours. This shrinks any graph by an expected constant fraction, so the number of
    iterations is logarithmic even for a path graph (Bögeholz et al., "In-database connected
    component analysis").
    """
    edges = edges.toDF("node", "neighbour")
    edges = _simplify_edges(edges.union(edges.select("neighbour", "node")))
    components = edges.select("node", F.col("node").alias("component")).limit(0)
    contractions = []
    while not edges.isEmpty():
        node_rank, neighbour_rank = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "neighbour")
        )
        mapping = stage(
            edges.groupBy("node").agg(
                F.min(F.least(node_rank, neighbour_rank))["node"].alias("into")
            )
        )
        contractions.append(mapping)
        for endpoint in ("node", "neighbour"):
            mapped_edges = edges.join(mapping.toDF(endpoint, "into"), endpoint)
            edges = mapped_edges.drop(endpoint).withColumnRenamed("into", endpoint)
        edges = _simplify_edges(edges)
    for mapping in reversed(contractions):
        components = mapping.join(
            components.toDF("into", "component"), "into", "left"
        ).select("node", F.coalesce("component", "into").alias("component"))
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return stage(edges.filter(F.col("node") != F.col("neighbour")).distinct())
