"""Test that lineup rows are shuffled only once, using synthetic lineups."""

import pytest

from tests.support import rows_of, measure_shuffle_bytes
from touchline.operators import lineups
from touchline.operators.matching import Linkage
from touchline.sources.tables import create_literal_df

GAME_ID_BYTES = 128
LINEUPS_SCHEMA = (
    "lineup_id bigint, id_odsp string, player string, team string, minutes int"
)
EVENTS_SCHEMA = (
    "id_event bigint, received_at int, id_odsp string, player string, event_team string, "
    "is_goal int"
)


def linked(spark, *links):
    schema = "player string, id bigint, club string, match_round int"
    return Linkage(None, None, create_literal_df(spark, links, schema))


def test_lineup_rows_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lineups_df = spark.range(20_000).selectExpr(
        *("id AS lineup_id", "sha2(string(id), 512) AS id_odsp"),
        *("'al x' AS player", "'Barca' AS team", "45 AS minutes"),
    )
    events_df = lineups_df.filter("lineup_id < 100").selectExpr(
        *("lineup_id AS id_event", "1 AS received_at", "id_odsp", "player"),
        *("team AS event_team", "1 AS is_goal"),
    )
    games_df = lineups_df.select("id_odsp").hint("broadcast")
    rates_df = lineups.goals_per_ninety(
        events_df, games_df, lineups_df, linked(spark, ("al x", 1, None, 1))
    )
    rows, shuffle_bytes = measure_shuffle_bytes(spark, lambda: rows_of(rates_df))
    assert rows == [("al x", 1, 20_000, 900_000, 100, 0.01)]
    # Each game id is shuffled twice: once in its lineup row and once in its game row.
    assert shuffle_bytes < 2.5 * GAME_ID_BYTES * 20_000


@pytest.mark.parametrize("hot_rows", [1000, 2], ids=["ordinary", "crowded"])
def test_handles_duplicates_nulls_and_same_name_on_both_teams(
    spark, settings, monkeypatch, hot_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lineups, "HOT_ROWS", hot_rows)
    lineup_rows = [
        *[(1, "g", "al x", "Barca", 90)] * 3,
        (2, "g", "al x", "Nordby", 30),
        *[(3, "h", "al x", "Barca", 90), (4, "h", "al x", "Barca", None)],
        *[(5, "h", "al x", "Nordby", 0), (6, "h", "al x", "FC Nordby", 15)],
        (7, "i", "al x", "Barca", 45),
        *[(8, "unknown", "al x", "Barca", 90), (9, None, "al x", "Barca", 90)],
        *[
            (10, "g", None, "Barca", 90),
            (11, "g", "al x", None, 90),
            (12, "i", "", "", 10),
        ],
    ]
    event_rows = [
        *[(1, 1, "g", "al x", "Barca", 1)] * 2,
        *[(2, 1, "g", "al x", "Nordby", 1), (3, 1, "g", "al x", "Nordby", 1)],
        *[(4, 1, "i", "al x", "Barca", 1), (4, 2, "i", "al x", "Barca", None)],
        *[(5, 1, "h", "al x", "Barca", 1), (6, 1, "unknown", "al x", "Barca", 1)],
        *[(7, 1, "g", "al x", None, 1), (8, 1, None, "al x", "Barca", 1)],
        (9, 1, "g", None, "Barca", 1),
    ]
    rates_df = lineups.goals_per_ninety(
        create_literal_df(spark, event_rows, EVENTS_SCHEMA),
        create_literal_df(
            spark, [("g",), ("g",), ("h",), ("i",), (None,)], "id_odsp string"
        ),
        create_literal_df(spark, lineup_rows, LINEUPS_SCHEMA),
        linked(spark, ("al x", 1, None, 1), ("al x", 2, "Nordby", 2), ("", 3, None, 1)),
        above=0,
    )
    assert rows_of(rates_df) == [
        ("", 3, 1, 10, 0, 0.0),
        ("al x", 1, 3, 180, 3, 1.5),
        ("al x", 2, 2, 45, 2, 4.0),
    ]
