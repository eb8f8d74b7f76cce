"""DuckDB reference queries for the jobs in ``diagnostics``."""

from __future__ import annotations

from touchline.plans.cleaning_sql import (
    PREPARED_CTES,
    normalize_name_sql,
    roster_last_name_key_sql,
)
from touchline.plans.linking_sql import (
    LINK_APPLIES_CONDITION,
    LATEST_VERDICTS,
    LINK_CTES,
    SUMMARY_CTES,
)
from touchline.sql import build_query

FUNNEL = build_query(
    """
    SELECT n AS match_round,
           (SELECT count(*) FROM links WHERE match_round = n) AS links,
           (SELECT count(DISTINCT player) FROM links WHERE match_round = n) AS players,
           (SELECT count(DISTINCT id) FROM links WHERE match_round = n) AS ids,
           (SELECT count(DISTINCT player) FROM match_events)
               - (SELECT count(DISTINCT player) FROM links WHERE match_round <= n) AS players_left,
           (SELECT count(*) FROM roster)
               - (SELECT count(DISTINCT id) FROM links WHERE match_round <= n) AS ids_left
    FROM (VALUES (1), (2), (3), (4)) numbers(n)""",
    **LINK_CTES,
)

SUSPECT_LINKS = build_query(
    """
    FROM (
        SELECT player, id, match_round,
               NOT EXISTS (FROM players p WHERE p.player = l.player AND p.event_team = l.club)
                   AS never_at_club,
               contains(player, ' ') AND contains(name, ' ') AND left(player, 1) <> left(name, 1)
                   AS initials_differ,
               EXISTS (FROM links o WHERE o.id = l.id AND o.player <> l.player) AS id_shared,
               EXISTS (FROM links o WHERE o.player = l.player AND o.id <> l.id
                       AND NOT (o.match_round = 2 AND l.match_round = 2 AND o.club <> l.club))
                   AS events_shared
        FROM links l JOIN prepared_roster USING (id)
    )
    WHERE never_at_club OR initials_differ OR id_shared OR events_shared""",
    **LINK_CTES,
)

PRECISION = build_query(
    """
    SELECT coalesce(match_round, 0) AS match_round, count(*) AS judged,
           sum(is_match)::BIGINT AS confirmed, avg(is_match) AS confirmed_share
    FROM verdicts LEFT JOIN links USING (player, id) GROUP BY 1""",
    **LINK_CTES,
    verdicts=LATEST_VERDICTS,
)

COVERAGE = build_query(
    """
    SELECT league, season, count(*) AS event_rows, count(*) FILTER (linked) AS linked_rows,
           count(*) FILTER (is_goal = 1) AS goals,
           count(*) FILTER (is_goal = 1 AND linked) AS linked_goals,
           linked_goals / nullif(goals, 0) AS goal_share
    FROM marked JOIN (SELECT DISTINCT * FROM games) USING (id_odsp)
    GROUP BY league, season""",
    **LINK_CTES,
    marked=f"SELECT *, EXISTS (FROM links l WHERE {LINK_APPLIES_CONDITION}) AS linked FROM prepared_events e",
)

GOAL_RECONCILIATION = build_query(
    """
    SELECT CASE WHEN listings = 0 THEN 'no_game'
                WHEN player IS NULL THEN 'no_player'
                WHEN player NOT IN (SELECT player FROM links) THEN 'unlinked'
                WHEN applying = 0 THEN 'other_team'
                WHEN applying = 1 THEN 'once'
                ELSE 'several' END AS outcome,
           count(*) AS goals, sum(applying * listings)::BIGINT AS credited
    FROM scored GROUP BY 1""",
    **LINK_CTES,
    scored=f"""
        SELECT player, (SELECT count(*) FROM games g WHERE g.id_odsp = e.id_odsp) AS listings,
               (SELECT count(*) FROM links l WHERE {LINK_APPLIES_CONDITION}) AS applying
        FROM prepared_events e WHERE is_goal = 1""",
)

PLAYER_REASONS = build_query(
    f"""
    SELECT *, CASE WHEN free_ids > 0 THEN 'ambiguous'
                   WHEN namesake_ids > 0 THEN 'taken'
                   WHEN {roster_last_name_key_sql(normalize_name_sql("player"))}
                        IN (SELECT last_name FROM prepared_roster) THEN 'name_format'
                   ELSE 'not_in_roster' END AS reason
    FROM namesakes""",
    **LINK_CTES,
    leftover="SELECT DISTINCT player, last_name FROM unlinked_players",
    namesakes="""
        SELECT player,
               (SELECT count(*) FROM prepared_roster WHERE last_name = p.last_name) AS namesake_ids,
               (SELECT count(*) FROM unlinked_ids WHERE last_name = p.last_name) AS free_ids,
               (SELECT count(*) FROM leftover WHERE last_name = p.last_name AND player <> p.player)
                   AS rivals
        FROM leftover p""",
)

ROSTER_REASONS = build_query(
    """
    SELECT id, namesake_players, free_players,
           CASE WHEN name IS NULL THEN 'no_name'
                WHEN id IN (SELECT id FROM links) THEN 'no_game'
                WHEN namesake_players = 0 THEN 'not_in_events'
                WHEN free_players = 0 THEN 'taken'
                ELSE 'ambiguous' END AS reason,
           EXISTS (FROM prepared_events WHERE event_team = club) AS club_in_events
    FROM namesakes""",
    **SUMMARY_CTES,
    namesakes="""
        SELECT id, name, club,
               (SELECT count(DISTINCT player) FROM players WHERE last_name = r.last_name)
                   AS namesake_players,
               (SELECT count(DISTINCT player) FROM unlinked_players WHERE last_name = r.last_name)
                   AS free_players
        FROM prepared_roster r ANTI JOIN summary USING (id)""",
)

AMBIGUOUS_KEYS = build_query(
    " UNION ALL ".join(f"""
        SELECT '{key}' AS key_type, {key} AS key_value, players, ids, players * ids AS pairs,
               event_rows
        FROM (SELECT {key}, count(DISTINCT player) AS players, count(*) AS event_rows
              FROM prepared_events GROUP BY ALL)
        JOIN (SELECT {key}, count(*) AS ids FROM prepared_roster GROUP BY ALL) USING ({key})
        WHERE players * ids > 1""" for key in ("name", "last_name")),
    **PREPARED_CTES,
)

_GAPS = """
    SELECT event_team AS team, 'events' AS found_in, count(*) AS row_count
    FROM prepared_events ANTI JOIN prepared_roster ON event_team = club
    WHERE event_team IS NOT NULL GROUP BY event_team
    UNION ALL
    SELECT club, 'roster', count(*)
    FROM prepared_roster ANTI JOIN prepared_events ON event_team = club
    WHERE club IS NOT NULL GROUP BY club"""

TEAM_GAPS = build_query(_GAPS, **PREPARED_CTES)

TEAM_ALIASES = build_query(
    """
    SELECT team, club, count(*) AS votes,
           (sum(count(*)) OVER (PARTITION BY team))::BIGINT AS total_votes
    FROM gaps JOIN players ON event_team = team JOIN links USING (player)
    WHERE match_round <> 2 AND club IS NOT NULL
    GROUP BY team, club
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, club) = 1""",
    **LINK_CTES,
    gaps=_GAPS,
)
