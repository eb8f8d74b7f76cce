"""DuckDB reference queries for the jobs in ``spellings``."""

from __future__ import annotations

from touchline.functions.names import CLUB_ALIASES, NAME_REPLACEMENTS, TEAM_ALIASES
from touchline.plans.cleaning_sql import (
    last_name_key_sql,
    initialled,
    normalize_name_sql,
)
from touchline.plans.spellings import NONSTANDARD_SPACES
from touchline.sql import build_nested_replace


def _rewrites_sql(table: str, column: str, rewrite_expr: str) -> str:
    return f"""
        SELECT {column} AS written, count(*) AS row_count, {rewrite_expr} AS rewritten
        FROM {table} GROUP BY {column}"""


def _changed_rewrites_sql(table: str, column: str, rewrite_expr: str) -> str:
    return f"FROM ({_rewrites_sql(table, column, rewrite_expr)}) WHERE written <> rewritten"


NAMES_WITHOUT_NOISE = _rewrites_sql(
    "roster", "name", build_nested_replace("name", NAME_REPLACEMENTS)
)
NORMALIZED_NAMES = _rewrites_sql("roster", "name", normalize_name_sql("name"))
CLUB_SPELLINGS = _rewrites_sql(
    "roster", "club", build_nested_replace("club", CLUB_ALIASES)
)
TEAM_SPELLINGS = _rewrites_sql(
    "match_events", "event_team", build_nested_replace("event_team", TEAM_ALIASES)
)
INITIAL_KEYS = _rewrites_sql("match_events", "player", initialled("player"))
LAST_NAME_KEYS = _rewrites_sql("match_events", "player", last_name_key_sql("player"))
PLAYERS_WITH_CAPITALS = _changed_rewrites_sql("match_events", "player", "lower(player)")
PLAYERS_WITH_HYPHENS = _changed_rewrites_sql(
    "match_events", "player", "replace(player, '-', '')"
)
PLAYERS_WITH_NONSTANDARD_SPACES = _changed_rewrites_sql(
    "match_events",
    "player",
    f"regexp_replace(player, '[{NONSTANDARD_SPACES}]', ' ', 'g')",
)

PLAYERS_WITHOUT_FIRST_NAME = """
    SELECT player, count(*) AS row_count, instr(player, ' ')::INT AS first_space
    FROM match_events WHERE player NOT LIKE '% %' OR player LIKE ' %' GROUP BY player"""

_NORMALIZED = (
    f"(SELECT id, name, {normalize_name_sql('name')} AS linked_as FROM roster)"
)

ROSTER_INITIALS = f"""
    SELECT left(linked_as, 1) AS initial, count(*) AS ids FROM {_NORMALIZED} GROUP BY ALL"""

ROSTER_NAME_FORMS = f"""
    SELECT id, name,
           CASE WHEN regexp_matches(linked_as, '^[^ ][.] ') THEN 'initialled'
                WHEN linked_as LIKE '% %' THEN 'full'
                WHEN name IS NOT NULL THEN 'one_word' END AS form
    FROM {_NORMALIZED}"""

ROSTER_LABELS = (
    "SELECT id, name || ' (' || coalesce(club, 'no club') || ')' AS label FROM roster"
)

ALL_TEAM_SPELLINGS = f"""
    SELECT *, 'roster' AS source FROM ({CLUB_SPELLINGS})
    UNION ALL SELECT *, 'events' FROM ({TEAM_SPELLINGS})"""
