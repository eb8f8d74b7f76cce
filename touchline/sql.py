"""Helpers for the DuckDB reference queries that cross-check the Spark jobs."""

from __future__ import annotations

from touchline.functions.text import Replacements


def build_query(select: str, **ctes: str) -> str:
    """Prepend named CTEs to a query. Each CTE may reference the ones before it."""
    cte_sql = ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())
    return f"WITH RECURSIVE {cte_sql}\n{select}"


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def build_nested_replace(expression: str, replacements: Replacements) -> str:
    """Build nested SQL ``replace`` calls that apply the replacements in order."""
    for old, new in replacements:
        expression = (
            f"replace({expression}, {quote_literal(old)}, {quote_literal(new)})"
        )
    return expression
