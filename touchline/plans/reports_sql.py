"""DuckDB SQL equivalents of the jobs in ``reports``."""

from __future__ import annotations

from touchline.plans.linking_sql import SUMMARY_CTES
from touchline.sql import build_query

_REPORT_CTES = {
    **SUMMARY_CTES,
    "scorers": "FROM summary WHERE sum_goals > 10",
    "rates": "SELECT *, sum_goals / num_of_games AS rate FROM summary WHERE num_of_games > 10",
    "missing_players": """
        SELECT player, sum(is_goal)::BIGINT AS sum_goals, max(date) AS max_date
        FROM match_events JOIN games USING (id_odsp) ANTI JOIN summary USING (player)
        GROUP BY ALL""",
    "missing_ids": "FROM prepared_roster ANTI JOIN summary USING (id)",
}

_REPORTS = {
    "median_goals_by_height": """
        SELECT height, median(sum_goals) AS median_goals FROM scorers GROUP BY ALL""",
    "goals_at_height": "SELECT height, sum_goals FROM scorers WHERE height = '6''5'",
    "top_positions": """
        SELECT position, median(sum_goals) AS median_goals FROM scorers
        GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 15""",
    "goals_per_game": "SELECT player, sum_goals, num_of_games, rate AS goals_per_game FROM rates",
    "club_goals_per_game": "SELECT club, sum(rate) AS goals_per_game FROM rates GROUP BY ALL",
    "duplicate_ids": "FROM (SELECT id, count(*) AS c FROM summary GROUP BY ALL) WHERE c > 1",
    "duplicate_players": """
        FROM (SELECT player, count(*) AS c FROM summary GROUP BY ALL) WHERE c > 1""",
    "inspect_players": "FROM summary WHERE player IN ('rafael', 'rafinha')",
    "unmatched_players": "FROM missing_players",
    "matched_count": "SELECT count(*) AS num_of_players FROM summary",
    "unmatched_scorer_count": """
        SELECT count(player) AS num_of_players FROM missing_players WHERE sum_goals > 0""",
    "unmatched_roster_count": "SELECT count(*) AS num_of_players FROM missing_ids",
    "unmatched_roster": "FROM missing_ids",
}

MEDIAN_GOALS_BY_HEIGHT = build_query(_REPORTS["median_goals_by_height"], **_REPORT_CTES)
GOALS_AT_HEIGHT = build_query(_REPORTS["goals_at_height"], **_REPORT_CTES)
TOP_POSITIONS = build_query(_REPORTS["top_positions"], **_REPORT_CTES)
GOALS_PER_GAME = build_query(_REPORTS["goals_per_game"], **_REPORT_CTES)
CLUB_GOALS_PER_GAME = build_query(_REPORTS["club_goals_per_game"], **_REPORT_CTES)
DUPLICATE_IDS = build_query(_REPORTS["duplicate_ids"], **_REPORT_CTES)
DUPLICATE_PLAYERS = build_query(_REPORTS["duplicate_players"], **_REPORT_CTES)
INSPECTED_PLAYERS = build_query(_REPORTS["inspect_players"], **_REPORT_CTES)
UNMATCHED_PLAYERS = build_query(_REPORTS["unmatched_players"], **_REPORT_CTES)
MATCHED_COUNT = build_query(_REPORTS["matched_count"], **_REPORT_CTES)
UNMATCHED_SCORER_COUNT = build_query(_REPORTS["unmatched_scorer_count"], **_REPORT_CTES)
UNMATCHED_ROSTER_COUNT = build_query(_REPORTS["unmatched_roster_count"], **_REPORT_CTES)
UNMATCHED_ROSTER = build_query(_REPORTS["unmatched_roster"], **_REPORT_CTES)

REPORT_SIZES = build_query(
    " UNION ALL ".join(
        f"SELECT '{report_name}' AS report, count(*) AS row_count FROM ({report_sql})"
        for report_name, report_sql in _REPORTS.items()
    ),
    **_REPORT_CTES,
)
