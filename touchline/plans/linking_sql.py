"""DuckDB reference queries for the jobs in ``linking``."""

from __future__ import annotations

from touchline.functions.names import CLUB_ALIASES
from touchline.plans.cleaning_sql import (
    PREPARED_CTES,
    last_name_key_sql,
    initialled,
    normalize_name_sql,
    prepared_events,
)
from touchline.plans.validation_sql import build_latest_events_sql
from touchline.sources.schemas import PROFILE_COLUMNS, RATING_COLUMNS
from touchline.sql import build_query, build_nested_replace

_ATTRIBUTES = ", ".join(f'r."{name}"' for name in (*PROFILE_COLUMNS, *RATING_COLUMNS))


def _unclaimed_pairs_sql(join_condition: str, claimed_cte: str) -> str:
    return f"""
        SELECT DISTINCT p.player, r.id, r.club
        FROM players p JOIN prepared_roster r ON {join_condition}
        WHERE NOT EXISTS (FROM {claimed_cte} c WHERE c.player = p.player)
          AND NOT EXISTS (FROM {claimed_cte} c WHERE c.id = r.id)"""


def _one_to_one_pairs_sql(join_condition: str, claimed_cte: str) -> str:
    return f"""
        SELECT * FROM ({_unclaimed_pairs_sql(join_condition, claimed_cte)})
        QUALIFY count(*) OVER (PARTITION BY player) = 1 AND count(*) OVER (PARTITION BY id) = 1"""


_SAME_CLUB = "p.event_team = r.club"

PLAYER_CTES = {
    **PREPARED_CTES,
    "players": """
        SELECT DISTINCT player, name, last_name, event_team
        FROM prepared_events WHERE player IS NOT NULL""",
    "no_links": "SELECT '' AS player, 0::BIGINT AS id, 0 AS match_round WHERE false",
}

LINK_CTES = {
    **PLAYER_CTES,
    "by_name": _one_to_one_pairs_sql("p.player = r.name", "no_links"),
    "by_team": f"""
        SELECT p.player, r.id, r.club
        FROM players p JOIN prepared_roster r ON p.name = r.name AND {_SAME_CLUB}
        WHERE r.id NOT IN (SELECT id FROM by_name)
        QUALIFY count(*) FILTER (p.player NOT IN (SELECT player FROM by_name))
                OVER (PARTITION BY r.id) = 1""",
    "claimed_two": "SELECT player, id FROM (FROM by_name UNION ALL FROM by_team)",
    "by_initial": _one_to_one_pairs_sql("p.name = r.name", "claimed_two"),
    "claimed_three": "SELECT player, id FROM (FROM claimed_two UNION ALL BY NAME FROM by_initial)",
    "by_last_name": _one_to_one_pairs_sql("p.last_name = r.last_name", "claimed_three"),
    "links": """
        SELECT *, 1 AS match_round FROM by_name UNION ALL SELECT *, 2 FROM by_team
        UNION ALL SELECT *, 3 FROM by_initial UNION ALL SELECT *, 4 FROM by_last_name""",
    "unlinked_players": "FROM players ANTI JOIN links USING (player)",
    "unlinked_ids": "FROM prepared_roster ANTI JOIN links USING (id)",
}

# Join condition that is true when link l applies to event e.
LINK_APPLIES_CONDITION = (
    "l.player = e.player AND (l.match_round <> 2 OR l.club = e.event_team)"
)

SUMMARY_CTES = {
    **LINK_CTES,
    "listed_games": "FROM games",
    "counted": f"""
        SELECT l.*, e.is_goal, g.id_odsp, g.date, g.season
        FROM links l JOIN prepared_events e ON {LINK_APPLIES_CONDITION} JOIN listed_games g USING (id_odsp)""",
    "totals": """
        SELECT player, id, club, match_round, sum(is_goal)::BIGINT AS sum_goals,
               count(DISTINCT id_odsp) AS num_of_games, max(date) AS max_date
        FROM counted GROUP BY ALL""",
    "summary": f"""
        SELECT player, id, t.club, {_ATTRIBUTES}, sum_goals, num_of_games, max_date
        FROM totals t JOIN prepared_roster r USING (id)""",
}

EXACT_NAME_LINKS = build_query("SELECT player, id FROM by_name", **LINK_CTES)
INITIAL_AND_TEAM_LINKS = build_query("FROM by_team", **LINK_CTES)
CLAIMED_AFTER_TWO = build_query("FROM claimed_two", **LINK_CTES)
INITIAL_LINKS = build_query("FROM by_initial", **LINK_CTES)
CLAIMED_AFTER_THREE = build_query("FROM claimed_three", **LINK_CTES)
LAST_NAME_LINKS = build_query("FROM by_last_name", **LINK_CTES)
UNSCOPED_LINKS = build_query(
    "SELECT player, id FROM links WHERE match_round <> 2", **LINK_CTES
)
CLAIMED_LINKS = build_query("SELECT player, id FROM links", **LINK_CTES)
ALL_LINKS = build_query("FROM links", **LINK_CTES)

PLAYER_SUMMARY = build_query("FROM summary", **SUMMARY_CTES)
UNSCOPED_SUMMARY = build_query(
    "FROM summary ANTI JOIN by_team USING (player, id)", **SUMMARY_CTES
)
TEAM_SCOPED_SUMMARY = build_query(
    "FROM summary SEMI JOIN by_team USING (player, id)", **SUMMARY_CTES
)

DEDUPLICATED_SUMMARY = build_query(
    "FROM summary",
    **SUMMARY_CTES
    | {
        "prepared_events": prepared_events(
            f"({build_latest_events_sql('match_events')})"
        ),
        "listed_games": "SELECT DISTINCT * FROM games",
    },
)

LATEST_VERDICTS = """
    FROM link_reviews WHERE is_match IN (0, 1)
    QUALIFY review_id = max(review_id) OVER (PARTITION BY player, id)"""

LINKS_WITH_MANUAL_VERDICTS = build_query(
    """
    SELECT *, count(*) OVER (PARTITION BY id) > 1 AS id_shared,
           EXISTS (FROM scoped b WHERE b.player = a.player AND b.id <> a.id
                                   AND coalesce(a.scope = b.scope, true)) AS events_shared
    FROM scoped a""",
    **LINK_CTES,
    verdicts=LATEST_VERDICTS,
    pairs="""
        SELECT player, id, match_round, 'rule' AS source
        FROM links ANTI JOIN verdicts USING (player, id)
        UNION ALL
        SELECT player, id, match_round, if(match_round IS NULL, 'manual', 'confirmed')
        FROM verdicts LEFT JOIN links USING (player, id) WHERE is_match = 1""",
    scoped="""
        SELECT player, id, club,
               if(match_round = 2 OR source = 'manual' AND count(*) OVER (PARTITION BY player) > 1,
                  club, NULL) AS scope,
               match_round, source
        FROM pairs LEFT JOIN prepared_roster USING (id)""",
)

_DATED_CANDIDATES = build_query(
    """
    SELECT player, id, s.club, count(DISTINCT row_no) AS event_rows
    FROM (SELECT *, row_number() OVER () AS row_no FROM prepared_events) e
    JOIN games USING (id_odsp) JOIN prepared_roster r USING (name) JOIN spells s USING (id)
    WHERE s.club = event_team AND date BETWEEN coalesce(from_date, date) AND coalesce(to_date, date)
    GROUP BY ALL""",
    spells=f"""
        SELECT id, {build_nested_replace("club", CLUB_ALIASES)} AS club, from_date, to_date FROM club_history
        UNION ALL
        SELECT id, r.club, NULL, NULL FROM prepared_roster r ANTI JOIN club_history USING (id)""",
)

LINKS_AS_OF_GAME_DATE = build_query(
    f"""
    SELECT l.*, if(match_round = 2, event_rows,
                   (SELECT count(*) FROM match_events e WHERE e.player = l.player)) AS event_rows
    FROM links l LEFT JOIN ({_DATED_CANDIDATES}) USING (player, id, club)""",
    **LINK_CTES | {"by_team": f"""
            SELECT player, id, club FROM ({_DATED_CANDIDATES}) WHERE id NOT IN (SELECT id FROM by_name)
            QUALIFY count(DISTINCT player) FILTER (player NOT IN (SELECT player FROM by_name))
                    OVER (PARTITION BY id) = 1"""},
)

_LEARNED_ALIASES = build_query(
    """
    SELECT event_team, l.club
    FROM players ANTI JOIN prepared_roster r ON event_team = r.club JOIN links l USING (player)
    WHERE match_round <> 2 AND l.club IS NOT NULL GROUP BY event_team, l.club
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY event_team)""",
    **LINK_CTES,
)

LINKS_WITH_LEARNED_ALIASES = build_query(
    "FROM links",
    **LINK_CTES | {"players": f"""
            SELECT DISTINCT player, name, last_name, coalesce(club, event_team) AS event_team
            FROM prepared_events LEFT JOIN ({_LEARNED_ALIASES}) USING (event_team)"""},
)

LINKS_OF_CLEANED_PLAYERS = build_query(
    """
    SELECT *, (SELECT count(*) FROM spellings s WHERE s.cleaned = l.player) AS spellings
    FROM links l""",
    spellings=f"""
        SELECT player, {normalize_name_sql("player")} AS cleaned
        FROM (SELECT DISTINCT player FROM match_events)""",
    **LINK_CTES | {"players": f"""
            SELECT DISTINCT cleaned AS player, {initialled("cleaned")} AS name,
                   {last_name_key_sql("cleaned")} AS last_name, event_team
            FROM prepared_events JOIN spellings USING (player)"""},
)


def _strict_round_sql(round_number: int, join_condition: str, claimed_cte: str) -> str:
    new_links_sql = f"SELECT player, id, {round_number} FROM ({_one_to_one_pairs_sql(join_condition, claimed_cte)})"
    return f"FROM {claimed_cte} UNION ALL {new_links_sql}"


STRICT_LINKS = build_query(
    "FROM fifth",
    **PLAYER_CTES,
    first=_strict_round_sql(1, f"p.player = r.name AND {_SAME_CLUB}", "no_links"),
    second=_strict_round_sql(2, "p.player = r.name", "first"),
    third=_strict_round_sql(3, f"p.name = r.name AND {_SAME_CLUB}", "second"),
    fourth=_strict_round_sql(4, "p.name = r.name", "third"),
    fifth=_strict_round_sql(5, f"p.last_name = r.last_name AND {_SAME_CLUB}", "fourth"),
)
