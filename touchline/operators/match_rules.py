"""The matching rules, and the cascades built from them.

A *player* is a distinct non-null ``player`` value in the event log and an *id* is a roster row.
Both are unlinked (``free``) until a matching round links them. The rules operate on *records*: one
per id, and one per player and team, whose ``id`` is null. Ambiguity is detected from counts per
key, so the candidate pairs for a common surname are never materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.operators.key_groups import KeyGroups, with_sql_columns

# Columns derived from the name alone, so each has a single value per player or id.
NAME_COLUMNS = frozenset({"player", "name", "last_name"})

# Internal columns that the rules add to the records, which therefore cannot be match keys.
_WORKING_COLUMNS = frozenset(
    "family member free key partner match_round asks offered".split()
)


@dataclass(frozen=True)
class MatchRound:
    """A rule that matches a player to an id if one of its events agrees on all columns of ``on``.

    ``on`` maps event columns to roster columns. By default an unlinked player and an unlinked id
    are linked if neither has another unlinked match, and the link covers all the player's events.

    With ``per_club``, a link covers only the events played for the id's club, so players with the
    same name at different clubs each get their own id. An unlinked id that matches exactly one
    unlinked player is then linked to every matching player, including those already linked.
    """

    on: Mapping[str, str]
    per_club: bool = False

    def __post_init__(self):
        if not self.on:
            raise ValueError("a matching round needs at least one pair of key columns")
        if reserved_cols := _WORKING_COLUMNS.intersection(
            [*self.on, *self.on.values()]
        ):
            raise ValueError(
                f"rename {sorted(reserved_cols)}: the matching rules use these names"
            )
        if "id" in self.on or "player" in self.on.values():
            raise ValueError(
                "only the roster may have a column id, and only events a player"
            )
        if self.per_club and self.on.get("event_team") != "club":
            raise ValueError(
                "a per-club matching round must compare event_team with club"
            )

    @property
    def compares_names(self) -> bool:
        """Whether the round compares name columns, which limits matches to one name family."""
        return any(NAME_COLUMNS.issuperset(pair) for pair in self.on.items())


EXACT_NAME = MatchRound({"player": "name"})
INITIAL_AND_TEAM = MatchRound({"name": "name", "event_team": "club"}, per_club=True)
INITIAL = MatchRound({"name": "name"})
LAST_NAME = MatchRound({"last_name": "last_name"})

STANDARD_CASCADE = (EXACT_NAME, INITIAL_AND_TEAM, INITIAL, LAST_NAME)

# Produces only one-to-one links, and matches on last name only when the team matches too.
STRICT_CASCADE = (
    MatchRound({"player": "name", "event_team": "club"}),
    EXACT_NAME,
    MatchRound({"name": "name", "event_team": "club"}),
    INITIAL,
    MatchRound({"last_name": "last_name", "event_team": "club"}),
)


def apply_rules(
    records: DataFrame, cascade: Sequence[MatchRound], key_groups: KeyGroups
) -> DataFrame:
    """Run ``cascade`` on the ``free`` records and return ``(player, id, club, match_round)``."""
    records = with_sql_columns(
        records,
        member="struct(player, id)",
        partner="string(NULL)",
        match_round="int(NULL)",
    )
    base_cols = records.columns
    for round_number, rule in enumerate(cascade, 1):
        records = _count_candidates(records, rule, key_groups)
        if rule.per_club:
            records = _link_per_club(records, key_groups)
        else:
            has_single_key = NAME_COLUMNS.issuperset(rule.on)
            records = _link_one_to_one(records, key_groups, has_single_key)
        records = with_sql_columns(
            records,
            free="free AND NOT linked",
            partner="if(linked, offer, partner)",
            match_round=f"if(linked, {round_number}, match_round)",
        ).selectExpr(*[f"`{name}`" for name in base_cols])
        if not any(later_rule.per_club for later_rule in cascade[round_number:]):
            # Drop players that are already linked, since only per-club rules need them.
            records = records.filter("free OR id IS NOT NULL")
    linked_ids = records.filter("id IS NOT NULL AND partner IS NOT NULL")
    return linked_ids.selectExpr("partner AS player", "id", "club", "match_round")


def _count_candidates(
    records: DataFrame, rule: MatchRound, key_groups: KeyGroups
) -> DataFrame:
    """Add each record's match ``key`` and the unlinked candidates for that key.

    ``free_ids`` counts the unlinked ids. ``sole_player`` is the unlinked player, if it is unique.
    """
    key_exprs = [
        f"if(id IS NULL, `{event_col}`, `{roster_col}`)"
        for event_col, roster_col in rule.on.items()
    ]
    all_not_null = " AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)
    records = key_groups.aggregate(
        with_sql_columns(
            records, key=f"if({all_not_null}, struct({', '.join(key_exprs)}), NULL)"
        ),
        "key",
        free_ids="count(if(free, id, NULL))",
        first_player="min(if(free, player, NULL))",
        last_player="max(if(free, player, NULL))",
    )
    has_single_player = "key IS NOT NULL AND first_player = last_player"
    return with_sql_columns(
        records, sole_player=f"if({has_single_player}, first_player, NULL)"
    )


def _link_one_to_one(
    records: DataFrame, key_groups: KeyGroups, has_single_key: bool
) -> DataFrame:
    """Flag players and ids that match only each other as ``linked``; ``offer`` holds the player."""
    is_unique_match = "free AND sole_player IS NOT NULL AND free_ids = 1"
    if has_single_key:
        return with_sql_columns(records, linked=is_unique_match, offer="sole_player")

    # A player has one key per team, and is linked only if exactly one of them matches an id.
    records = key_groups.aggregate(
        records,
        "member",
        alone_somewhere=f"bool_or({is_unique_match})",
        first_fit="min(if(free_ids > 0, key, NULL))",
        last_fit="max(if(free_ids > 0, key, NULL))",
    )
    is_unambiguous = "alone_somewhere AND first_fit = last_fit"
    records = key_groups.aggregate(
        records, "key", mutual=f"bool_and(NOT free OR {is_unambiguous})"
    )
    return with_sql_columns(
        records,
        linked=f"{is_unambiguous} AND (id IS NULL OR mutual)",
        offer="sole_player",
    )


def _link_per_club(records: DataFrame, key_groups: KeyGroups) -> DataFrame:
    """Flag the unlinked ids that match exactly one unlinked player as ``linked``.

    Each such id gets one row per matching player, with the player in ``offer``.
    """
    is_resolvable = "sole_player IS NOT NULL AND free_ids > 0"
    records = with_sql_columns(
        records, fits=f"{is_resolvable} AND (free OR id IS NULL)"
    )
    records = key_groups.pair(
        records, "key", "fits AND id IS NOT NULL", offer="if(fits, player, NULL)"
    )
    # A link at one club marks the player as linked for all of its teams.
    return key_groups.aggregate(records, "member", linked="bool_or(fits)")
