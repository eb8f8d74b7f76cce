"""DuckDB SQL equivalents of the jobs in ``scoring``."""

from __future__ import annotations

from touchline.plans.cleaning_sql import (
    PREPARED_CTES,
    PREPARED_LINEUPS,
    ROSTER_MEASURES,
)
from touchline.plans.linking_sql import LINK_APPLIES_CONDITION, LINK_CTES, SUMMARY_CTES
from touchline.plans.validation_sql import build_latest_events_sql
from touchline.sources.schemas import RATING_COLUMNS
from touchline.sql import build_query

_DISTINCT_GAMES = "(SELECT DISTINCT * EXCLUDE (received_at) FROM games)"

_SCORING_CTES = {
    **SUMMARY_CTES,
    "measured": f"FROM summary JOIN ({ROSTER_MEASURES}) USING (id)",
    "scorers": "FROM measured WHERE sum_goals > 10",
    "regulars": "FROM measured WHERE num_of_games > 10 AND sum_goals IS NOT NULL",
}

CORRELATIONS = build_query(
    " UNION ALL ".join(
        f"""
        SELECT '{column}' AS attribute, count({column}) AS n,
               nullif(corr({column}, sum_goals), 'NaN'::DOUBLE) AS corr_goals,
               nullif(corr({column}, sum_goals / num_of_games), 'NaN'::DOUBLE) AS corr_rate
        FROM regulars"""
        for column in (
            *RATING_COLUMNS,
            "height_cm",
            "weight_kg",
            "value_eur",
            "wage_eur",
        )
    ),
    **_SCORING_CTES,
)

SKILL_BANDS = build_query(
    f"""
    SELECT skill, (floor(rating / 10) * 10)::INT AS band, count(*) AS players,
           median(sum_goals) AS median_goals, sum(sum_goals) / sum(num_of_games) AS goals_per_game
    FROM regulars UNPIVOT (rating FOR skill IN ({", ".join(RATING_COLUMNS)}))
    GROUP BY ALL""",
    **_SCORING_CTES,
)

GOAL_HISTOGRAM = build_query(
    """
    SELECT height, 11 + (sum_goals - 11) // 5 * 5 AS bin_start, count(*) AS players,
           count(*) / sum(count(*)) OVER (PARTITION BY height) AS share
    FROM scorers GROUP BY 1, 2""",
    **_SCORING_CTES,
)

POSITION_AND_HEIGHT = build_query(
    " UNION ALL ".join(
        f"""
        SELECT '{level}' AS level, {group_cols}, count(*) AS players,
               sum(sum_goals)::BIGINT AS total_goals, median(sum_goals) AS median_goals
        FROM scorers GROUP BY ALL HAVING count(*) > 0"""
        for level, group_cols in (
            ("both", "position, height"),
            ("position", "position, NULL"),
            ("height", "NULL, height"),
            ("all", "NULL, NULL"),
        )
    ),
    **_SCORING_CTES,
)

BEST_VALUE = build_query(
    """
    SELECT position,
           row_number() OVER (PARTITION BY position
                              ORDER BY wage_eur / sum_goals, id, player)::INT AS place,
           player, id, sum_goals, wage_eur, wage_eur / sum_goals AS wage_per_goal
    FROM scorers WHERE position IS NOT NULL AND wage_eur > 0
    QUALIFY place <= 5""",
    **_SCORING_CTES,
)

SEASON_SUMMARY = build_query(
    """
    SELECT s.*, s.sum_goals - b.sum_goals AS goal_change
    FROM seasons s
    LEFT JOIN seasons b ON b.player = s.player AND b.id = s.id AND b.season = s.season - 1""",
    **SUMMARY_CTES,
    seasons="""
        SELECT player, id, season, sum(is_goal)::BIGINT AS sum_goals,
               count(DISTINCT id_odsp) AS num_of_games
        FROM counted GROUP BY ALL""",
)

TOP_SCORERS = build_query(
    f"""
    SELECT league, season, id, r.name, count(*) AS goals,
           rank() OVER (PARTITION BY league, season ORDER BY count(*) DESC)::INT AS place
    FROM ({build_latest_events_sql("prepared_events")}) e
    JOIN {_DISTINCT_GAMES} USING (id_odsp) JOIN links l ON {LINK_APPLIES_CONDITION} JOIN roster r USING (id)
    WHERE is_goal = 1 AND league IS NOT NULL AND season IS NOT NULL
    GROUP BY league, season, id, r.name
    QUALIFY place <= 3""",
    **LINK_CTES,
)

TEAM_SPELLS = build_query(
    """
    SELECT player, row_number() OVER (PARTITION BY player ORDER BY min(overall)) AS spell_no,
           event_team AS team, min(date) AS first_date, max(date) AS last_date,
           count(*) AS appearances
    FROM numbered GROUP BY player, event_team, overall - with_team""",
    **PREPARED_CTES,
    played="""
        SELECT DISTINCT player, event_team, id_odsp, date
        FROM prepared_events JOIN games USING (id_odsp)
        WHERE player IS NOT NULL AND event_team IS NOT NULL AND date IS NOT NULL""",
    numbered="""
        SELECT *,
               row_number() OVER (PARTITION BY player ORDER BY date, id_odsp, event_team)
                   AS overall,
               row_number() OVER (PARTITION BY player, event_team ORDER BY date, id_odsp)
                   AS with_team
        FROM played""",
)

SCORING_FORM = build_query(
    """
    SELECT player, id, id_odsp, date, row_number() OVER career AS game_no, goals,
           (sum(goals) OVER (career ROWS 4 PRECEDING))::BIGINT AS goals_last_five,
           (sum(goals) OVER career)::BIGINT AS goals_to_date
    FROM played WINDOW career AS (PARTITION BY player, id ORDER BY date, id_odsp)""",
    **SUMMARY_CTES,
    played="""
        SELECT player, id, id_odsp, date, sum(coalesce(is_goal, 0))::BIGINT AS goals
        FROM counted WHERE date IS NOT NULL GROUP BY ALL""",
)


def _build_rating_iteration_ctes(num_iterations: int) -> dict[str, str]:
    def build_rating_sql(goals_col: str, opponent_cte: str) -> str:
        return f"""
            SELECT s.team, if(m = 0, 1, (sum({goals_col}) + m) / (m * (1 + sum(rating)))) AS rating
            FROM sides s JOIN {opponent_cte} o ON o.team = s.opponent GROUP BY s.team, m"""

    ctes = {"defence_0": "SELECT DISTINCT team, 1::DOUBLE AS rating FROM sides"}
    for iteration in range(1, num_iterations + 1):
        ctes[f"attack_{iteration}"] = build_rating_sql(
            "scored", f"defence_{iteration - 1}"
        )
        ctes[f"defence_{iteration}"] = build_rating_sql(
            "conceded", f"attack_{iteration}"
        )
    return ctes


TEAM_STRENGTH = build_query(
    """
    SELECT team, count(*) AS num_of_games, a.rating AS attack, d.rating AS defence
    FROM sides JOIN attack_10 a USING (team) JOIN defence_10 d USING (team) GROUP BY ALL""",
    usable=f"""
        FROM {_DISTINCT_GAMES}
        WHERE home_team <> away_team AND home_goals >= 0 AND away_goals >= 0""",
    sides="""
        SELECT *, avg(scored) OVER () AS m
        FROM (SELECT home_team, away_team, home_goals, away_goals FROM usable
              UNION ALL SELECT away_team, home_team, away_goals, home_goals FROM usable
        ) both_ways(team, opponent, scored, conceded)""",
    **_build_rating_iteration_ctes(10),
)

ATTRIBUTED_EVENTS = build_query(
    f"""
    SELECT id_event, received_at, id_odsp, season, e.player, is_goal, id, match_round
    FROM prepared_events e
    LEFT JOIN {_DISTINCT_GAMES} USING (id_odsp) LEFT JOIN links l ON {LINK_APPLIES_CONDITION}""",
    **LINK_CTES,
)

GOALS_PER_NINETY = build_query(
    f"""
    SELECT l.player, id, count(DISTINCT id_odsp) AS games_played, sum(e.minutes)::BIGINT AS minutes,
           sum(e.goals)::BIGINT AS goals, 90 * sum(e.goals) / sum(e.minutes) AS goals_per_ninety
    FROM links l JOIN played e ON {LINK_APPLIES_CONDITION} GROUP BY ALL HAVING games_played > 10""",
    **SUMMARY_CTES,
    current_events=build_latest_events_sql("prepared_events"),
    current_lines=f"""
        FROM ({PREPARED_LINEUPS})
        QUALIFY row_number() OVER (PARTITION BY id_odsp, player, event_team
                                   ORDER BY lineup_id DESC) = 1""",
    played="""
        SELECT *, (SELECT count(*) FROM current_events e
                   WHERE is_goal = 1 AND e.id_odsp = s.id_odsp AND e.player = s.player
                     AND e.event_team = s.event_team) AS goals
        FROM current_lines s SEMI JOIN games USING (id_odsp) WHERE minutes > 0""",
)
