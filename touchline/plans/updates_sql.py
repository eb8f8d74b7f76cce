"""DuckDB reference queries for the jobs in ``updates``."""

from __future__ import annotations

from touchline.plans.cleaning_sql import prepared_roster
from touchline.plans.linking_sql import ALL_LINKS, LINK_CTES, SUMMARY_CTES
from touchline.sql import build_query

UPDATED_ROSTER = """
    SELECT * FROM roster ANTI JOIN roster_updates USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, removed) FROM roster_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT removed"""

_UPDATED_LINKS = build_query(
    "FROM links",
    **LINK_CTES | {"prepared_roster": prepared_roster(f"({UPDATED_ROSTER})")},
)

LINK_CHANGES = f"""
    SELECT player, id,
           CASE WHEN a.match_round IS NULL THEN 'added'
                WHEN b.match_round IS NULL THEN 'removed' ELSE 'changed' END AS change,
           a.match_round AS old_round, b.match_round AS new_round,
           a.club AS old_club, b.club AS new_club
    FROM ({ALL_LINKS}) a FULL JOIN ({_UPDATED_LINKS}) b USING (player, id)
    WHERE a.match_round IS DISTINCT FROM b.match_round OR a.club IS DISTINCT FROM b.club"""

REFRESHED_SUMMARY = build_query(
    "SELECT * EXCLUDE (match_round) FROM totals", **SUMMARY_CTES
)
