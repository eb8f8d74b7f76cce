"""DuckDB reference queries for the jobs in ``streams`` that have no batch equivalent."""

from __future__ import annotations

from touchline.plans.cleaning_sql import PREPARED_EVENTS
from touchline.plans.linking_sql import SUMMARY_CTES
from touchline.plans.validation_sql import build_latest_events_sql
from touchline.sql import build_query

CURRENT_EVENTS = build_latest_events_sql("match_events")

LINK_TOTALS = build_query(
    "SELECT * EXCLUDE (club, match_round) FROM totals", **SUMMARY_CTES
)

DAILY_TEAM_GOALS = build_query(
    """
    SELECT event_team AS team, event_ts::DATE AS day, count(*) FILTER (NOT late) AS on_time_rows,
           count(*) FILTER (NOT late AND is_goal = 1) AS goals, count(*) FILTER (late) AS late_rows
    FROM deliveries WHERE event_ts IS NOT NULL AND event_team IS NOT NULL GROUP BY ALL""",
    deliveries=f"""
        SELECT DISTINCT *, received_at > event_ts + INTERVAL 24 HOURS AS late
        FROM ({PREPARED_EVENTS})""",
)

EVENTS_WITH_GAMES = """
    SELECT DISTINCT id_event, e.received_at, id_odsp, player, is_goal, date, league
    FROM match_events e JOIN games g USING (id_odsp)
    WHERE abs(epoch_us(g.received_at) - epoch_us(e.received_at)) <= 168 * 3600 * 1e6"""
