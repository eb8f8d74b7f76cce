"""Resolve ambiguous names by iterative elimination: each new link can disambiguate others."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.group_solver import MAX_LOCAL_ROWS, solve_by_group
from touchline.operators.hot_keys import join_aggregate
from touchline.operators.matching import Linkage
from touchline.sources.batch_log import BatchLog


def link_by_elimination(
    linkage: Linkage, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Return new ``(player, id, pass_no)`` links for the players and ids ``linkage`` left unlinked.

    A player's candidates are the ids with the same last name at any of the player's teams. In each
    pass, every player with one remaining candidate proposes a link to it, and ids with exactly one
    proposal are linked. Iteration stops when a pass adds no links.
    """
    # Ids sharing a last name and club never get a proposal, so two are enough to represent them.
    ids_per_club = linkage.unlinked_ids.groupBy(
        "last_name", F.col("club").alias("event_team")
    ).agg(F.array_distinct(F.array(F.min("id"), F.max("id"))).alias("ids"))
    candidates = join_aggregate(
        linkage.unlinked_players, ids_per_club, ["last_name", "event_team"], "inner"
    )
    return solve_by_group(
        candidates.select("last_name", "player", F.explode("ids").alias("id")),
        "last_name",
        _eliminate_locally,
        _eliminate_on_cluster,
        "player string, id bigint, pass_no int",
        max_local_rows,
        ends=(F.col("player"), F.col("id")),
    )


def _eliminate_on_cluster(candidates: DataFrame) -> DataFrame:
    """Run elimination as Spark jobs.

    Proposals are never withdrawn, so each pass only revisits players who just lost a candidate.
    """
    spark = candidates.sparkSession
    link_log, proposal_log = (
        BatchLog(spark, purpose, "player string, id bigint")
        for purpose in ("elimination", "proposals")
    )
    active_candidates = candidates
    for pass_no in count(1):
        proposals = proposal_log.write(
            pass_no, _filter_single_partner_pairs(active_candidates, "player")
        )
        uncontested = _filter_single_partner_pairs(proposals, "id").join(
            proposal_log.before(pass_no), "id", "left_anti"
        )
        new_links = link_log.write(pass_no, uncontested)
        if new_links.isEmpty():
            return link_log.read().select(
                "player", "id", F.col("batch").cast("int").alias("pass_no")
            )
        eliminated = candidates.join(new_links, "id", "left_semi")
        active_candidates = candidates.join(eliminated, "player", "left_semi").join(
            link_log.read(), "id", "anti"
        )


def _filter_single_partner_pairs(pairs: DataFrame, side: str) -> DataFrame:
    """Return the pairs whose ``side`` value maps to exactly one value in the other column."""
    (other_side,) = set(pairs.columns) - {side}
    unique_value = F.when(F.min(other_side) == F.max(other_side), F.max(other_side))
    return pairs.groupBy(side).agg(unique_value.alias(other_side)).dropna()


def _eliminate_locally(
    candidates: list[tuple[str, int]],
) -> Iterator[tuple[str, int, int]]:
    ids_by_player = defaultdict(set)
    players_by_id = defaultdict(set)
    proposal_counts = Counter()
    for player, roster_id in candidates:
        ids_by_player[player].add(roster_id)
        players_by_id[roster_id].add(player)

    changed, pass_no = set(ids_by_player), 0
    while changed:
        proposals = {
            name: min(ids_by_player[name])
            for name in changed
            if len(ids_by_player[name]) == 1
        }
        proposal_counts.update(proposals.values())
        changed, pass_no = set(), pass_no + 1
        for player, roster_id in proposals.items():
            if proposal_counts[roster_id] == 1:
                yield player, roster_id, pass_no
                for affected_player in players_by_id[roster_id]:
                    ids_by_player[affected_player].remove(roster_id)
                    changed.add(affected_player)
