"""Maximum bipartite matching between players and roster ids.

Both solvers search for *augmenting paths*: alternating paths from an unmatched player to an
unmatched id. A matching with no augmenting path is maximum (Berge's theorem). The solvers work on
key memberships, so the candidate pairs for a shared name are never materialized.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import name_family
from touchline.operators.candidate_graph import build_key_memberships
from touchline.operators.group_solver import MAX_LOCAL_ROWS, solve_by_group
from touchline.operators.hot_keys import join_aggregate, get_latest_records
from touchline.operators.matching import Linkage
from touchline.operators.sequences import with_row_number
from touchline.sources.batch_log import BatchLog
from touchline.sources.scratch import stage

_PATH_SCHEMA = "array<struct<player: string, id: bigint>>"


def largest_pairing(
    linkage: Linkage, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Return a maximum one-to-one matching of the players and ids ``linkage`` left unlinked."""
    members = build_key_memberships(linkage.unlinked_players, linkage.unlinked_ids)
    return solve_by_group(
        members.select(
            name_family(F.col("key_name")).alias("family"), "key", "player", "id"
        ),
        "family",
        _find_max_matching_locally,
        _pair_on_cluster,
        "player string, id bigint",
        max_local_rows,
        ends=(F.col("key"), F.struct("player", "id")),
    )


def _pair_on_cluster(members: DataFrame) -> DataFrame:
    players = members.select("key", "player").dropna()
    ids = members.select("key", "id").dropna()
    pairs = members.select("player", "id").limit(0)
    while not (new_pairs := _find_augmenting_paths(players, ids, pairs)).isEmpty():
        pairs = stage(
            pairs.join(new_pairs, "player", "left_anti").unionByName(new_pairs)
        )
    return pairs


def _find_augmenting_paths(
    players: DataFrame, ids: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the new pairs on disjoint augmenting paths, using BFS from all unmatched players."""
    spark = players.sparkSession
    path_log = BatchLog(spark, "paths", f"root string, path {_PATH_SCHEMA}")
    current_matches = pairs.withColumnRenamed("player", "holder")
    unmatched = players.select("player").distinct().join(pairs, "player", "left_anti")
    frontier = unmatched.withColumns(
        {"root": F.col("player"), "path": F.array().cast(_PATH_SCHEMA)}
    )
    for depth in count():
        reached = stage(
            _allocate_ids_round_robin(frontier.join(players, "player"), ids)
            .select(
                "root",
                "id",
                F.array_append("path", F.struct("player", "id")).alias("path"),
            )
            .join(current_matches, "id", "left")
        )
        augmenting_paths = reached.filter(F.col("holder").isNull())
        completed = path_log.write(
            depth, augmenting_paths.groupBy("root").agg(F.min("path").alias("path"))
        )
        frontier = stage(
            reached.join(completed, "root", "left_anti").select(
                F.col("holder").alias("player"), "root", "path"
            )
        )
        if frontier.isEmpty():
            return path_log.read().select(F.inline("path"))
        ids = stage(ids.join(reached, "id", "left_anti"))


def _allocate_ids_round_robin(frontier: DataFrame, ids: DataFrame) -> DataFrame:
    """Allocate each key's ids round-robin to its frontier players, keeping one player per id."""
    numbered_players = with_row_number(frontier, ["key"], ["player"])
    player_counts = numbered_players.groupBy("key").agg(F.count("*").alias("seats"))
    numbered_ids = with_row_number(
        join_aggregate(ids, player_counts, "key", "inner"), ["key"], ["id"]
    )
    numbered_ids = numbered_ids.withColumn(
        "row_no", (F.col("row_no") - 1) % F.col("seats") + 1
    )
    allocated = numbered_ids.join(numbered_players, ["key", "row_no"]).select(
        "id", "player", "root", "path"
    )
    return get_latest_records(allocated, ["id"], ["player"])


def _find_max_matching_locally(
    members: list[tuple[str, str | None, int | None]],
) -> list[tuple[str, int]]:
    keys_by_player = defaultdict(list)
    ids_by_key = defaultdict(set)
    for key, player, roster_id in sorted(members, key=repr):
        if player is None:
            ids_by_key[key].add(roster_id)
        else:
            keys_by_player[player].append(key)

    player_by_id: dict[int, str] = {}
    unmatched = list(keys_by_player)
    for phase in count():
        # All searches in a phase share the same iterators, so each phase takes linear time.
        free_ids = {
            key: iter(sorted(ids.difference(player_by_id)))
            for key, ids in ids_by_key.items()
        }
        all_ids = {
            key: iter(sorted(ids, reverse=phase % 2)) for key, ids in ids_by_key.items()
        }
        visited: set[int] = set()
        candidates = {
            player: chain(*map(free_ids.get, keys), *map(all_ids.get, keys))
            for player, keys in keys_by_player.items()
        }
        remaining = [
            player
            for player in unmatched
            if not _try_augment(player, candidates, visited, player_by_id)
        ]
        if len(remaining) == len(unmatched):
            return [(player, roster_id) for roster_id, player in player_by_id.items()]
        unmatched = remaining


def _try_augment(
    player: str,
    candidates: dict[str, Iterator[int]],
    visited: set[int],
    player_by_id: dict[int, str],
) -> bool:
    """Run DFS for an augmenting path from ``player``; if found, apply it and return True."""
    path: list[tuple[int, str]] = []
    while True:
        roster_id = next(
            (candidate for candidate in candidates[player] if candidate not in visited),
            None,
        )
        if roster_id is None:
            if not path:
                return False
            _, player = path.pop()
            continue
        visited.add(roster_id)
        path.append((roster_id, player))
        if roster_id not in player_by_id:
            player_by_id.update(path)
            return True
        player = player_by_id[roster_id]
