"""DuckDB SQL equivalents of the jobs in ``loading``."""

from __future__ import annotations

from touchline.operators.type_inference import (
    DATE,
    NUMBER_PATTERN,
    TIME_PATTERN,
    INTEGER_PATTERN,
)
from touchline.plans.cleaning_sql import prepared_events, prepared_roster
from touchline.plans.linking_sql import SUMMARY_CTES
from touchline.sources.schemas import FEED_SCHEMAS
from touchline.sql import build_query

# Spark type -> (regex the field must match, DuckDB type to cast it to).
_TYPE_CONVERSIONS = {
    "int": (INTEGER_PATTERN, "INTEGER"),
    "bigint": (INTEGER_PATTERN, "BIGINT"),
    "double": (NUMBER_PATTERN, "DOUBLE"),
    "date": (DATE, "DATE"),
    "timestamp": (f"{DATE}( {TIME_PATTERN})?", "TIMESTAMP"),
    "timestamp_ntz": (f"{DATE} {TIME_PATTERN}", "TIMESTAMP"),
}


def _strict_cast_sql(expr: str, spark_type: str) -> str:
    if spark_type == "string":
        return expr
    pattern, sql_type = _TYPE_CONVERSIONS[spark_type]
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _split_fields_sql(feed: str) -> str:
    return f"""
        SELECT [nullif(trim(field, '"'), '')
                FOR field IN regexp_extract_all(',' || line_text, ',("[^"]*"?|[^,]*)', 1)] AS fields
        FROM {feed}_csv WHERE line_no <> 1 AND trim(line_text, ' ') <> ''"""


def _typed(feed: str) -> str:
    columns = ", ".join(
        f'{_strict_cast_sql(f"fields[{index}]", field.dataType.simpleString())} AS "{field.name}"'
        for index, field in enumerate(FEED_SCHEMAS[feed], 1)
    )
    return f"(SELECT {columns} FROM ({_split_fields_sql(feed)}))"


def _infer_types_sql(feed: str) -> str:
    when_clauses = " ".join(
        f"WHEN count({_strict_cast_sql('fields[column_no]', spark_type)}) = count(fields[column_no])"
        f" THEN '{spark_type}'"
        for spark_type in ("int", "bigint", "double", "date", "timestamp")
    )
    columns = ", ".join(
        f"({index}, '{name}')" for index, name in enumerate(FEED_SCHEMAS[feed].names, 1)
    )
    return f"""
        SELECT '{feed}' AS feed, column_no, column_name,
               CASE WHEN count(fields[column_no]) = 0 THEN 'string' {when_clauses} ELSE 'string'
               END AS inferred_type
        FROM (VALUES {columns}) c(column_no, column_name) LEFT JOIN ({_split_fields_sql(feed)}) ON true
        GROUP BY column_no, column_name"""


LOADED_ROSTER = prepared_roster(_typed("roster"))
LOADED_EVENTS = prepared_events(_typed("match_events"))
LOADED_GAMES = f"SELECT * FROM {_typed('games')}"

SQUAD_SIZES = (
    f"SELECT club, count(DISTINCT id) AS ids FROM ({LOADED_ROSTER}) GROUP BY club"
)

INFERRED_TYPES = " UNION ALL ".join(_infer_types_sql(feed) for feed in FEED_SCHEMAS)

_FILE_BUILD_CTES = SUMMARY_CTES | {
    "prepared_roster": f"""
        FROM (SELECT DISTINCT * FROM ({LOADED_ROSTER}))
        WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1""",
    "prepared_events": LOADED_EVENTS,
    "listed_games": LOADED_GAMES,
}

SUMMARY_FROM_FILES = build_query("FROM summary", **_FILE_BUILD_CTES)

DIGEST_OF_SAVED_BUILD = build_query(
    """
    (SELECT 'top_positions' AS report, position AS label, median(sum_goals) AS amount
     FROM summary WHERE sum_goals > 1 GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 5)
    UNION ALL SELECT 'goals_at_height', height, sum_goals
              FROM summary WHERE height = '6''0' AND sum_goals > 0
    UNION ALL SELECT 'goals_per_game', player, sum_goals / num_of_games
              FROM summary WHERE num_of_games > 2
    UNION ALL SELECT 'inspect_players', player, sum_goals
              FROM summary WHERE player IN ('rafael', 'zelvinho')
    UNION ALL SELECT 'unmatched_players', player, sum(is_goal)
              FROM prepared_events JOIN listed_games USING (id_odsp)
              ANTI JOIN summary USING (player) GROUP BY ALL""",
    **_FILE_BUILD_CTES,
)


def _profile_exported_column_sql(
    feed: str, column_name: str, declared_type: str
) -> str:
    when_clauses = " ".join(
        f"WHEN count({_strict_cast_sql('field', spark_type)}) = count(field) THEN '{spark_type}'"
        for spark_type in ("int", "bigint", "double", "date", "timestamp")
    )
    type_exprs = {
        "roster": f"CASE WHEN count(field) = 0 THEN 'string' {when_clauses} ELSE 'string' END",
        "match_events": f"'{declared_type.removesuffix('_ntz')}'",
        "games": "'string'",
    }
    return f"""
        SELECT '{feed}' AS feed, '{column_name}' AS column_name, {type_exprs[feed]} AS data_type,
               count(*) AS row_count, count(field) AS filled,
               count(DISTINCT field) AS distinct_values
        FROM (SELECT nullif("{column_name}"::VARCHAR, '') AS field FROM {feed})"""


EXPORTED_COLUMNS = " UNION ALL ".join(
    _profile_exported_column_sql(feed, field.name, field.dataType.simpleString())
    for feed, schema in FEED_SCHEMAS.items()
    for field in schema
)
