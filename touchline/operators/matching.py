"""Link event players to roster ids through an ordered list of exact-key matching rounds.

The event log is reduced to distinct players and teams before matching. Roster ids must be unique
and non-null. See ``match_rules`` for the rule definitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import name_family, normalize_name
from touchline.operators.hot_keys import join_aggregate, split_by_key_size
from touchline.operators.key_groups import JoinKeyGroups, WindowKeyGroups
from touchline.operators.match_rules import (
    NAME_COLUMNS,
    STANDARD_CASCADE,
    MatchRound,
    apply_rules,
)
from touchline.operators.prepare import with_name_keys
from touchline.sources.scratch import truncate_lineage

PLAYER_COLUMNS = ("player", "event_team", "name", "last_name")

# Maximum number of records from one name family to match in a single task.
MAX_FAMILY_ROWS = 100_000


@dataclass(frozen=True)
class Linkage:
    """The result of a matching cascade, together with its two inputs.

    ``players`` has one row per player and team, ``ids`` has one row per roster id, and ``links`` is
    ``(player, id, club, match_round)``. All three are checkpointed and cheap to reuse.
    """

    players: DataFrame
    ids: DataFrame
    links: DataFrame
    cascade: Sequence[MatchRound] = STANDARD_CASCADE

    @property
    def scoped_links(self) -> DataFrame:
        """The links with a ``scope`` column: the team a link applies to, or null for all teams."""
        per_club_rounds = [
            round_no for round_no, rule in enumerate(self.cascade, 1) if rule.per_club
        ]
        return self.links.withColumn(
            "scope", F.when(F.col("match_round").isin(per_club_rounds), F.col("club"))
        )

    @property
    def unscoped_links(self) -> DataFrame:
        """The links that apply regardless of the player's team."""
        return self.scoped_links.filter(F.col("scope").isNull()).drop("scope")

    @property
    def links_by_team(self) -> DataFrame:
        """The links expanded to one row per applicable ``event_team``.

        Events join to this on player and team, so a name shared across many clubs does not fan
        out to the links of other clubs.
        """
        player_teams = self.players.select("player", "event_team")
        team_links = self.scoped_links.withColumnRenamed("scope", "event_team")
        return player_teams.join(self.unscoped_links, "player").unionByName(
            team_links.filter(F.col("event_team").isNotNull())
        )

    @property
    def unlinked_players(self) -> DataFrame:
        """The rows of ``players`` whose player has no link."""
        return self.players.join(self.links, "player", "left_anti")

    @property
    def unlinked_ids(self) -> DataFrame:
        """The rows of ``ids`` that have no link."""
        return self.ids.join(self.links, "id", "left_anti")


def link(
    events: DataFrame,
    roster: DataFrame,
    cascade: Sequence[MatchRound] = STANDARD_CASCADE,
    max_family_rows: int = MAX_FAMILY_ROWS,
) -> Linkage:
    """Run each matching round once, in order, on prepared events and a prepared roster."""
    return Matcher(
        select_player_keys(events, cascade), roster, cascade, max_family_rows
    ).linkage()


def link_normalized_players(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the standard links after normalizing ``player`` like a roster name.

    Spellings that normalize to the same name become one player, and ``spellings`` counts them.
    """
    normalized_players = truncate_lineage(
        select_player_keys(events).select(
            normalize_name(F.col("player")).alias("player"),
            F.col("player").alias("spelling"),
            "event_team",
        )
    )
    spelling_counts = normalized_players.groupBy("player").agg(
        F.count_distinct("spelling").alias("spellings")
    )
    return join_aggregate(
        link(normalized_players, roster).links, spelling_counts, "player", "inner"
    )


def select_player_keys(
    events: DataFrame, cascade: Sequence[MatchRound] = ()
) -> DataFrame:
    """Return the distinct players and teams in ``events``, with the match keys of ``cascade``."""
    columns = {"event_team"}.union(*(rule.on for rule in cascade)) - NAME_COLUMNS
    player_events = events.filter(F.col("player").isNotNull())
    return with_name_keys(player_events.select("player", *sorted(columns)).distinct())


def select_roster_keys(
    roster: DataFrame, cascade: Sequence[MatchRound] = ()
) -> DataFrame:
    """Select the roster's ids, names and clubs, along with the match keys of ``cascade``."""
    columns = {"id", "name", "last_name", "club"}.union(
        *(rule.on.values() for rule in cascade)
    )
    return roster.select(sorted(columns))


class Matcher:
    """Match ``players``, one row per player and team, against a roster by unioning the two.

    Name-based rules never link across name families, so records are partitioned by family once and
    all matching rounds run within those partitions. Families with more than ``max_family_rows``
    records, and cascades with rules that do not compare names, use distributed joins instead.

    ``from_log`` exposes the checkpointed rows of ``players`` with all their original columns.
    """

    def __init__(
        self,
        players: DataFrame,
        roster: DataFrame,
        cascade: Sequence[MatchRound] = STANDARD_CASCADE,
        max_family_rows: int = MAX_FAMILY_ROWS,
    ):
        self.cascade = tuple(cascade)
        roster_keys = select_roster_keys(roster, cascade)
        records = with_name_keys(players).unionByName(
            roster_keys, allowMissingColumns=True
        )
        # Records without a name never match, so spread them by id or team to avoid a hot key.
        family = F.coalesce(
            name_family(F.col("name")), F.col("id").cast("string"), "event_team"
        )
        records = truncate_lineage(records.withColumn("family", F.xxhash64(family)))
        self.from_log = records.filter("id IS NULL").select(players.columns)
        self.players = records.filter("player IS NOT NULL").select(*PLAYER_COLUMNS)
        if any(column not in PLAYER_COLUMNS for rule in cascade for column in rule.on):
            self.players = self.players.distinct()
        self.ids = records.filter("id IS NOT NULL").select(roster_keys.columns)

        match_columns = {column for rule in cascade for column in rule.on}
        records = records.select(
            sorted({"family", *PLAYER_COLUMNS, *match_columns, *roster_keys.columns})
        )
        self._ordinary, self._huge = None, records
        if all(rule.compares_names for rule in cascade):
            self._ordinary, self._huge = split_by_key_size(
                records, "family", max_family_rows
            )

    def linkage(self) -> Linkage:
        """Run the full cascade."""
        return Linkage(
            self.players,
            self.ids,
            truncate_lineage(self.match(self.cascade)),
            self.cascade,
        )

    def match(
        self, rules: Sequence[MatchRound], existing_links: DataFrame | None = None
    ) -> DataFrame:
        """Return the links produced by ``rules``, a subset of the cascade, given ``existing_links``."""
        link_dfs = []
        if self._ordinary is not None:
            partitioned_df = _with_free_flag(
                self._ordinary, existing_links
            ).repartition("family")
            link_dfs.append(apply_rules(partitioned_df, rules, WindowKeyGroups()))
        if self._huge is not None:
            link_dfs.append(
                apply_rules(
                    _with_free_flag(self._huge, existing_links), rules, JoinKeyGroups()
                )
            )
        return reduce(DataFrame.unionByName, link_dfs)


def _with_free_flag(records: DataFrame, existing_links: DataFrame | None) -> DataFrame:
    """Add a ``free`` column that is true for records not in ``existing_links``."""
    if existing_links is None:
        return records.withColumn("free", F.lit(True))
    player_expr = "struct(player, bigint(NULL) AS id)"
    id_expr = "struct(string(NULL) AS player, id)"
    members_expr = f"explode(array({player_expr}, {id_expr}))"
    linked_members = existing_links.selectExpr(
        f"{members_expr} AS member", "false AS free"
    ).distinct()
    records = join_aggregate(
        records.withColumn("member", F.struct("player", "id")), linked_members, "member"
    )
    return records.fillna({"free": True})
