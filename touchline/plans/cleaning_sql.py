"""DuckDB reference queries for the jobs in ``cleaning``."""

from __future__ import annotations

from touchline.functions.names import CLUB_ALIASES, NAME_REPLACEMENTS, TEAM_ALIASES
from touchline.functions.text import base_letters
from touchline.sql import build_query, quote_literal, build_nested_replace


def folded(text: str) -> str:
    """Return SQL that replaces accented letters with their base letters."""
    accent_map = base_letters()
    return f"translate({text}, {quote_literal(''.join(accent_map))}, {quote_literal(''.join(accent_map.values()))})"


def normalize_name_sql(name: str) -> str:
    """Return SQL that applies ``NAME_REPLACEMENTS`` to a name, folds accents and lowercases it."""
    return f"lower({folded(build_nested_replace(name, NAME_REPLACEMENTS))})"


def last_name_key_sql(name: str) -> str:
    """Return SQL for the last-name key."""
    return f"regexp_replace({name}, '^[^ ]* ', '')"


def initialled(name: str) -> str:
    """Return SQL for the initial key, which abbreviates the first name to its initial."""
    suffix = f"substr({name}, instr({name}, ' '))"
    return f"if(contains({name}, ' '), left({name}, 1) || '.' || {suffix}, {name})"


def roster_last_name_key_sql(normalized_name: str) -> str:
    """Return SQL for the roster's last-name key."""
    return f"lower({folded(last_name_key_sql(build_nested_replace(normalized_name, NAME_REPLACEMENTS)))})"


def prepared_roster(source: str) -> str:
    """Return SQL that normalizes a raw roster's names and clubs and adds the last-name key."""
    return f"""
        SELECT *, {roster_last_name_key_sql("name")} AS last_name
        FROM (SELECT * REPLACE ({normalize_name_sql("name")} AS name,
                                {build_nested_replace("club", CLUB_ALIASES)} AS club)
              FROM {source})"""


def prepared_events(source: str) -> str:
    """Return SQL that normalizes team names in raw events and adds the player name keys."""
    return f"""
        SELECT * REPLACE ({build_nested_replace("event_team", TEAM_ALIASES)} AS event_team),
               {initialled("player")} AS name, {last_name_key_sql("player")} AS last_name
        FROM {source}"""


def _parse_euros_sql(amount: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({amount}, '€[0-9]+([.][0-9]+)?[KM]?') THEN CAST(
            TRY_CAST(regexp_extract({amount}, '[0-9.]+') AS DECIMAL(28, 6))
            * CASE right({amount}, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS DOUBLE)
        END"""


PREPARED_ROSTER = prepared_roster("roster")
PREPARED_EVENTS = prepared_events("match_events")
PREPARED_CTES = {"prepared_roster": PREPARED_ROSTER, "prepared_events": PREPARED_EVENTS}

PREPARED_LINEUPS = f"""
    SELECT lineup_id, id_odsp, player, {build_nested_replace("team", TEAM_ALIASES)} AS event_team, minutes
    FROM lineups WHERE id_odsp || player || team IS NOT NULL"""

ROSTER_KEYS = f"SELECT id, name, last_name, club FROM ({PREPARED_ROSTER})"

ROSTER_MEASURES = f"""
    SELECT id,
           CASE WHEN regexp_full_match(height, '[0-9]+''[0-9]+')
                THEN (12 * split_part(height, '''', 1)::DOUBLE
                      + split_part(height, '''', 2)::DOUBLE) * 2.54
                WHEN regexp_full_match(height, '[0-9]+cm') THEN rtrim(height, 'cm')::DOUBLE
           END AS height_cm,
           CASE WHEN regexp_full_match(weight, '[0-9]+lbs')
                THEN rtrim(weight, 'lbs')::DOUBLE * 0.45359237
                WHEN regexp_full_match(weight, '[0-9]+kg') THEN rtrim(weight, 'kg')::DOUBLE
           END AS weight_kg,
           {_parse_euros_sql("value")} AS value_eur,
           {_parse_euros_sql("wage")} AS wage_eur,
           CASE WHEN regexp_full_match(joined, '[A-Z][a-z][a-z] [0-9][0-9]?, [0-9]{{4}}')
                THEN try_strptime(joined, '%b %d, %Y')::DATE
           END AS joined_date
    FROM roster"""

FOLDED_DOCUMENTS = build_query(
    """
    SELECT doc_id, folded,
           len([i FOR i IN range(1, len(old) + 1) IF old[i] <> new[i]])::INT AS chars_changed
    FROM characters""",
    texts=f"SELECT doc_id, text, {folded('text')} AS folded FROM documents",
    characters="SELECT *, split(text, '') AS old, split(folded, '') AS new FROM texts",
)
