"""DuckDB SQL equivalents of the jobs in ``profiles``."""

from __future__ import annotations

from touchline.plans.cleaning_sql import PREPARED_CTES
from touchline.plans.linking_sql import LINK_CTES, PLAYER_CTES
from touchline.plans.scoring_sql import ATTRIBUTED_EVENTS
from touchline.sql import build_query

EVENT_COUNT = "SELECT count(*) AS event_rows FROM match_events"

PLAYER_COUNT = "SELECT count(DISTINCT player) AS players FROM match_events"

EVENTS_BY_TYPE = (
    "SELECT event_type, count(*) AS event_rows FROM match_events GROUP BY ALL"
)

BUSIEST_PLAYERS = """
    SELECT player, count(*) AS event_rows FROM match_events
    GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 15"""

PLAYER_TEAMS = build_query(
    "SELECT player, event_team, name, last_name FROM players", **PLAYER_CTES
)

TEAMS_PER_PLAYER = build_query(
    "SELECT player, count(DISTINCT event_team) AS teams FROM prepared_events GROUP BY ALL",
    **PREPARED_CTES,
)

PLAYER_TEAM_TOTALS = build_query(
    """
    SELECT player, event_team, (sum(is_goal) FILTER (g.id_odsp IS NOT NULL))::BIGINT AS sum_goals,
           count(DISTINCT g.id_odsp) AS num_of_games, max(date) AS max_date
    FROM prepared_events e LEFT JOIN games g ON e.id_odsp = g.id_odsp GROUP BY ALL""",
    **PREPARED_CTES,
)

TEAM_GOALS = build_query(
    "SELECT event_team, sum(is_goal)::BIGINT AS goals FROM prepared_events GROUP BY ALL",
    **PREPARED_CTES,
)

TEAM_SCORING_RATES = f"""
    SELECT event_team, sum(sum_goals / nullif(num_of_games, 0)) AS goals_per_game
    FROM ({PLAYER_TEAM_TOTALS}) GROUP BY ALL"""

CONVERSION_BY_ZONE = """
    SELECT shot_zone, avg(is_goal) AS conversion
    FROM match_events WHERE event_type = 'attempt' GROUP BY ALL"""

GOALS_BY_POSITION_AND_SEASON = f"""
    SELECT season, position, count(*) AS goals
    FROM ({ATTRIBUTED_EVENTS}) JOIN roster USING (id) WHERE is_goal = 1 GROUP BY ALL"""

DELIVERY_DELAYS = """
    SELECT id_event, event_ts, received_at,
           date_sub('second', event_ts, received_at) AS delay_seconds
    FROM match_events"""

LATE_DELIVERIES = f"FROM ({DELIVERY_DELAYS}) WHERE delay_seconds > 86400"

PENALTY_GOALS = build_query(
    """
    SELECT id_event, id_odsp, event_team, player
    FROM prepared_events WHERE is_goal = 1 AND shot_zone = 'penalty_spot'""",
    **PREPARED_CTES,
)

BOOKINGS = """
    SELECT id_event, id_odsp, event_type, player
    FROM match_events WHERE event_type = 'yellow_card' OR event_type = 'red_card'"""

EVENTS_WITHOUT_GAME = """
    SELECT id_event, id_odsp, player, is_goal FROM match_events ANTI JOIN games USING (id_odsp)"""

EVENTS_ON_WRONG_SIDE = """
    SELECT id_event, id_odsp, event_team, side
    FROM match_events e SEMI JOIN games g ON e.id_odsp = g.id_odsp AND event_team = home_team
    WHERE side IS DISTINCT FROM 1"""

EVENTS_PER_GAME = """
    SELECT id_odsp, count(id_event) AS event_rows
    FROM (SELECT DISTINCT id_odsp FROM games) LEFT JOIN match_events USING (id_odsp) GROUP BY ALL"""

GAMES_BY_EVENT_COUNT = (
    f"SELECT event_rows, count(*) AS games FROM ({EVENTS_PER_GAME}) GROUP BY ALL"
)

GAME_MARGINS = """
    SELECT id_odsp, home_goals::BIGINT + away_goals AS goals,
           home_goals::BIGINT - away_goals AS home_margin
    FROM games"""

REPEATED_GAMES = (
    "SELECT id_odsp, count(*) AS listings FROM games GROUP BY ALL HAVING count(*) > 1"
)

LATEST_GAME_BY_LEAGUE = "SELECT league, max(date) AS max_date FROM games GROUP BY ALL"

GAMES_BY_ARRIVAL = "SELECT DISTINCT * FROM games ORDER BY received_at DESC"

SQUAD_LISTS = build_query(
    "SELECT club, last_name, id, name FROM prepared_roster", **PREPARED_CTES
)

MEDIAN_FINISHING_BY_POSITION = """
    SELECT position, median(finishing) AS median_finishing FROM roster GROUP BY ALL"""

FREE_AGENTS = build_query(
    "SELECT id, name FROM prepared_roster WHERE club IS NULL", **PREPARED_CTES
)

ROSTER_NAMESAKES = build_query(
    "SELECT id, name, club FROM prepared_roster QUALIFY count(name) OVER (PARTITION BY name) > 1",
    **PREPARED_CTES,
)

ROWS_DUE_FOR_UPDATE = "SELECT * FROM roster WHERE id IN (SELECT id FROM roster_updates)"

REVIEWS_WITH_NAMES = """
    SELECT review_id, player, id, name, club, is_match FROM link_reviews JOIN roster USING (id)"""

REVIEWS_OF_UNLINKED_PAIRS = build_query(
    """
    FROM link_reviews
    WHERE player NOT IN (SELECT player FROM links) AND id NOT IN (SELECT id FROM links)""",
    **LINK_CTES,
)
