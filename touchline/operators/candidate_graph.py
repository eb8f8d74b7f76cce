"""Build and cluster the graph of candidate matches between players and roster ids.

All players and ids that share a blocking key are candidates for each other. The graph is therefore
stored as key memberships, which scale with the number of people rather than the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import name_family
from touchline.operators.components import connected_components
from touchline.operators.group_solver import MAX_LOCAL_ROWS, solve_by_group
from touchline.operators.hot_keys import join_aggregate
from touchline.sources.scratch import truncate_lineage


def build_key_memberships(players: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per blocking ``key`` and ``player`` or ``id``, for keys found on both sides.

    A key is either a roster name, matched by a player's full name or initial key, or a last name
    and club. ``key_name`` is the key's name part and ``first_id`` its smallest id.
    """

    def explode_keys(*name_cols: str, club: str) -> Column:
        name_keys = [F.array(name) for name in name_cols]
        return F.explode(F.array(*name_keys, F.array("last_name", club))).alias("parts")

    members = (
        players.select("player", explode_keys("player", "name", club="event_team"))
        .distinct()
        .unionByName(
            ids.select("id", explode_keys("name", club="club")),
            allowMissingColumns=True,
        )
        .filter(F.forall("parts", lambda part: part.isNotNull()))
        .selectExpr("to_json(parts) AS key", "parts[0] AS key_name", "player", "id")
    )
    members = truncate_lineage(members)
    first_id = F.when(F.count("player") > 0, F.min("id"))
    first_id_per_key = members.groupBy("key").agg(first_id.alias("first_id"))
    return join_aggregate(members, first_id_per_key.dropna(), "key", "inner")


def find_candidate_clusters(
    players: DataFrame, ids: DataFrame, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Cluster the players and ids that have a candidate into connected components.

    ``cluster_id`` is the cluster's smallest id; the ``players`` and ``ids`` columns give its size.
    """
    memberships = build_key_memberships(players, ids).select(
        F.when(F.col("id").isNull(), "player").otherwise("id").alias("kind"),
        F.coalesce("player", F.col("id").cast("string")).alias("member"),
        "key_name",
        "first_id",
    )
    memberships = truncate_lineage(memberships)
    # Contract each key to its smallest id, so only members with multiple keys create edges.
    members = memberships.groupBy("kind", "member").agg(F.min("first_id").alias("node"))
    edges = (
        join_aggregate(memberships, members, ["kind", "member"], "inner")
        .filter(F.col("node") != F.col("first_id"))
        .select(name_family(F.col("key_name")).alias("family"), "node", "first_id")
    )
    components = solve_by_group(
        edges,
        "family",
        _find_components_locally,
        connected_components,
        "node bigint, component bigint",
        max_local_rows,
    )
    members = truncate_lineage(
        join_aggregate(members, components, "node").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count_if(F.col("kind") == "player").alias("players"),
        F.count_if(F.col("kind") == "id").alias("ids"),
    )
    return join_aggregate(members, clusters, "component").drop("component", "node")


def _find_components_locally(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    return [(node, find_root(node)) for node in parent]
