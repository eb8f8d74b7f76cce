"""Schemas of the three input feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The roster's descriptive string columns, in feed order.
PROFILE_COLUMNS = ("height", "value", "wage", "position", "joined", "weight")

# The roster's 34 skill ratings, in feed order.
RATING_COLUMNS = tuple("""
    crossing finishing headingaccuracy shortpassing volleys dribbling curve fkaccuracy longpassing
    ballcontrol acceleration sprintspeed agility reactions balance shotpower jumping stamina
    strength longshots aggression interceptions positioning vision penalties composure marking
    standingtackle slidingtackle gkdiving gkhandling gkkicking gkpositioning gkreflexes
    """.split())


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ROSTER_SCHEMA = _build_schema(
    id=LongType(),
    name=StringType(),
    club=StringType(),
    **dict.fromkeys(PROFILE_COLUMNS, StringType()),
    **dict.fromkeys(RATING_COLUMNS, IntegerType()),
)

MATCH_EVENTS_SCHEMA = _build_schema(
    id_event=LongType(),
    id_odsp=StringType(),
    event_ts=TimestampNTZType(),
    event_type=StringType(),
    side=IntegerType(),
    event_team=StringType(),
    player=StringType(),
    is_goal=IntegerType(),
    shot_zone=StringType(),
    struck_with=StringType(),
    situation=StringType(),
    commentary=StringType(),
    received_at=TimestampNTZType(),
)

GAMES_SCHEMA = _build_schema(
    id_odsp=StringType(),
    date=DateType(),
    league=StringType(),
    season=IntegerType(),
    home_team=StringType(),
    away_team=StringType(),
    home_goals=IntegerType(),
    away_goals=IntegerType(),
    received_at=TimestampNTZType(),
)

FEED_SCHEMAS = {
    "roster": ROSTER_SCHEMA,
    "match_events": MATCH_EVENTS_SCHEMA,
    "games": GAMES_SCHEMA,
}
