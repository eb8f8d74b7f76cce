"""DuckDB reference queries for the jobs in ``leftovers`` that can be expressed in SQL."""

from __future__ import annotations

from touchline.plans.cleaning_sql import normalize_name_sql
from touchline.plans.linking_sql import LINK_CTES, PLAYER_CTES
from touchline.sql import build_query


def _distinct_words_sql(text: str) -> str:
    return f"list_distinct([word FOR word IN string_split({text}, ' ') IF word <> ''])"


def _single_byte_encode_sql(text: str) -> str:
    """Return SQL that re-encodes text in a single-byte alphabet built for each compared pair.

    This is needed because DuckDB measures edit distance in bytes rather than characters.
    """
    return f"translate({text}, array_to_string(letters, ''), stand_ins)"


MISSPELLING_CANDIDATES = build_query(
    f"""
    SELECT player, row_number() OVER (PARTITION BY player ORDER BY distance, id)::INT AS place,
           id, distance
    FROM (SELECT player, id,
                 min(levenshtein({_single_byte_encode_sql("text")},
                                 {_single_byte_encode_sql("name")}))::INT AS distance
          FROM compared GROUP BY ALL)
    WHERE distance <= 2 QUALIFY place <= 3""",
    **LINK_CTES,
    spellings="SELECT DISTINCT player, unnest([player, name]) AS text FROM unlinked_players",
    compared="""
        SELECT player, text, id, name, list_distinct(string_split(text || name, '')) AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
        FROM spellings JOIN unlinked_ids ON abs(length(text) - length(name)) <= 2
        WHERE levenshtein(text, name) <= 2 * 4""",
)

REORDERING_CANDIDATES = build_query(
    """
    SELECT player, id, (len(p.words) - len(r.words))::INT AS extra_words
    FROM player_words p JOIN id_words r ON len(r.words) >= 2 AND list_has_all(p.words, r.words)""",
    **LINK_CTES,
    player_words=f"""
        SELECT player, {_distinct_words_sql(normalize_name_sql("player"))} AS words
        FROM (SELECT DISTINCT player FROM unlinked_players)""",
    id_words=f"SELECT id, {_distinct_words_sql('name')} AS words FROM unlinked_ids",
)

_CANDIDATES = " UNION ".join(
    f"SELECT player, id FROM players p JOIN prepared_roster r ON {condition}"
    for condition in (
        "p.player = r.name",
        "p.name = r.name",
        "p.last_name = r.last_name AND p.event_team = r.club",
    )
)

CANDIDATE_CLUSTERS = build_query(
    """
    SELECT *, count(*) FILTER (kind = 'player') OVER (PARTITION BY cluster_id) AS players,
           count(*) FILTER (kind = 'id') OVER (PARTITION BY cluster_id) AS ids
    FROM members""",
    **PLAYER_CTES,
    candidates=_CANDIDATES,
    reached="""
        SELECT id, id AS origin FROM candidates
        UNION
        SELECT b.id, origin
        FROM reached JOIN candidates a USING (id) JOIN candidates b ON a.player = b.player""",
    members="""
        SELECT 'id' AS kind, id::VARCHAR AS member, min(origin) AS cluster_id
        FROM reached GROUP BY id
        UNION ALL
        SELECT 'player', player, min(origin)
        FROM reached JOIN candidates USING (id) GROUP BY player""",
)

LEFTOVER_CANDIDATES = build_query(
    "FROM candidates ANTI JOIN links l USING (player) ANTI JOIN links m USING (id)",
    **LINK_CTES,
    candidates=_CANDIDATES,
)

ELIMINATION_LINKS = build_query(
    "SELECT player, id, pass_no FROM passes WHERE linked",
    **LINK_CTES,
    passes="""
        SELECT player, id, 0 AS pass_no, false AS linked, true AS stays_open
        FROM unlinked_players p
        JOIN unlinked_ids r ON p.last_name = r.last_name AND event_team = club
        UNION ALL
        SELECT *, bool_or(linked) OVER () AND NOT bool_or(linked) OVER (PARTITION BY id)
        FROM (SELECT player, id, pass_no + 1,
                     proposes AND count_if(proposes) OVER (PARTITION BY id) = 1 AS linked
              FROM (SELECT *, count(*) OVER (PARTITION BY player) = 1 AS proposes
                    FROM passes WHERE stays_open))""",
)
