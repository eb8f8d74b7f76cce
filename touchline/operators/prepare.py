"""Normalize the roster and the event log for matching.

Prepare each table only once: the team alias replacements are not idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import names
from touchline.functions.text import Replacements


def prepare_roster(
    roster: DataFrame, aliases: Replacements = names.CLUB_ALIASES
) -> DataFrame:
    """Normalize ``name``, add ``last_name`` and canonicalize ``club``."""
    return roster.withColumns(
        {
            "name": names.normalize_name(F.col("name")),
            "club": names.canonical_club(F.col("club"), aliases),
        }
    ).withColumn("last_name", names.normalized_last_name(F.col("name")))


def prepare_events(
    events: DataFrame, aliases: Replacements = names.TEAM_ALIASES
) -> DataFrame:
    """Add the name keys and canonicalize ``event_team``, leaving ``player`` unchanged."""
    return with_name_keys(events).withColumn(
        "event_team", names.canonical_team(F.col("event_team"), aliases)
    )


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add the match keys derived from ``player``: ``name`` (its initial key) and ``last_name``."""
    player = F.col("player")
    return df.withColumns(
        {"name": names.initial_key(player), "last_name": names.last_name_key(player)}
    )
