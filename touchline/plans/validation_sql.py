"""DuckDB reference queries for the jobs in ``validation``."""

from __future__ import annotations

from touchline.plans.cleaning_sql import (
    PREPARED_EVENTS,
    PREPARED_LINEUPS,
    PREPARED_ROSTER,
    normalize_name_sql,
)
from touchline.sql import build_query

_GAME_MISSING = "NOT EXISTS (FROM games g WHERE g.id_odsp = t.id_odsp)"
_INVALID_GOAL_FLAG = "coalesce(is_goal NOT IN (0, 1), true)"

_CHECKS = (
    ("roster", "name_null", "name IS NULL"),
    ("roster", "club_null", "club IS NULL"),
    ("roster", "name_shared", "id IN (SELECT id FROM namesakes)"),
    ("games", "date_null", "date IS NULL"),
    ("games", "game_repeated", "row_number() OVER (PARTITION BY id_odsp) > 1"),
    ("match_events", "player_null", "player IS NULL"),
    ("match_events", "player_placeholder", "player IN ('NA', '')"),
    ("match_events", "team_null", "event_team IS NULL"),
    ("match_events", "goal_flag_bad", _INVALID_GOAL_FLAG),
    ("match_events", "event_repeated", "row_number() OVER (PARTITION BY id_event) > 1"),
    ("match_events", "game_missing", _GAME_MISSING),
)


def build_latest_events_sql(relation: str) -> str:
    """Build SQL that selects the most recently received row for each event."""
    return f"""
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY id_event ORDER BY received_at DESC) = 1"""


INPUT_VIOLATIONS = build_query(
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{check}' AS check_name,
               count(*) FILTER (fails) AS failing, count(*) AS total
        FROM (SELECT {condition} AS fails FROM {table} t)"""
        for table, check, condition in _CHECKS
    ),
    namesakes=f"FROM ({PREPARED_ROSTER}) QUALIFY count(name) OVER (PARTITION BY name) > 1",
)

EVENT_STATUSES = f"""
    SELECT id_event, received_at,
           CASE WHEN row_number() OVER (PARTITION BY id_event, received_at) > 1 THEN 'copy'
                WHEN received_at < max(received_at) OVER (PARTITION BY id_event) THEN 'superseded'
                WHEN {_GAME_MISSING} THEN 'no_game'
                WHEN coalesce(player, '') IN ('', 'NA') THEN 'no_player'
                WHEN event_team IS NULL THEN 'no_team'
                WHEN {_INVALID_GOAL_FLAG} THEN 'bad_flag'
                ELSE 'ok' END AS status
    FROM match_events t"""

RECONCILED_SCORES = f"""
    SELECT id_odsp, home_goals, away_goals,
           count(*) FILTER (is_goal = 1 AND side = 1) AS home_logged,
           count(*) FILTER (is_goal = 1 AND side = 2) AS away_logged,
           CASE WHEN count(id_event) = 0 THEN 'no_events'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'no_score'
                WHEN home_goals = home_logged AND away_goals = away_logged THEN 'agree'
                ELSE 'differ' END AS status
    FROM (SELECT DISTINCT * FROM games)
    LEFT JOIN ({build_latest_events_sql("match_events")}) USING (id_odsp)
    GROUP BY id_odsp, home_goals, away_goals"""


def _to_single_byte_chars(column: str) -> str:
    """Build SQL that maps each character to one byte, since DuckDB's edit distance counts bytes."""
    char_index = "list_position(list_sort(list_distinct(split(a || b, ''))), c)"
    return f"array_to_string([chr({char_index}) FOR c IN split({column}, '') IF c <> ''], '')"


RECONCILED_LINEUPS = build_query(
    """
    SELECT id_odsp, team, player, events, goals,
           CASE WHEN count(written) = 0 THEN 'no_sheet'
                WHEN bool_or(written = player) THEN 'listed'
                WHEN min(distance) > 2 THEN 'not_listed'
                WHEN count(*) = 1 THEN 'respelled' ELSE 'ambiguous' END AS status,
           CASE status WHEN 'listed' THEN player WHEN 'respelled' THEN max(written) END
               AS sheet_name
    FROM nearest GROUP BY id_odsp, team, player, events, goals""",
    named=f"""
        SELECT id_odsp, event_team AS team, player, count(*) AS events,
               count(*) FILTER (is_goal = 1) AS goals, {normalize_name_sql("player")} AS a
        FROM ({build_latest_events_sql(f"({PREPARED_EVENTS})")})
        WHERE id_odsp || event_team || player IS NOT NULL GROUP BY ALL""",
    sheets=f"""
        SELECT DISTINCT id_odsp, event_team AS team, player AS written, {normalize_name_sql("player")} AS b
        FROM ({PREPARED_LINEUPS})""",
    nearest=f"""
        SELECT *, CASE WHEN a = b THEN 0 WHEN levenshtein(a, b) > 8 THEN 3
                       ELSE levenshtein(coalesce({_to_single_byte_chars("a")}, ''),
                                        coalesce({_to_single_byte_chars("b")}, '')) END AS distance
        FROM named LEFT JOIN sheets USING (id_odsp, team)
        QUALIFY rank() OVER (PARTITION BY id_odsp, team, player ORDER BY distance) = 1""",
)
