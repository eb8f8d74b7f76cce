"""Tests that incremental totals read each batch's appearances back once, using synthetic events."""

from datetime import date

from tests.support import rows_of, count_rows_read
from touchline.operators.incremental import StoredTotals
from touchline.operators.summary import team_totals
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df

BATCH_SIZE = 10_000
EVENTS_SCHEMA = "id_odsp string, player string, event_team string, is_goal int"


def test_batch_and_its_appearances_are_each_scanned_once(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    games = spark.range(200).selectExpr(
        "string(id) AS id_odsp", "date_add(date'2020-01-01', int(id) * 20) AS date"
    )
    events = spark.range(2 * BATCH_SIZE).selectExpr(
        *("id", "string(id DIV 100) AS id_odsp", "string(id % 100) AS player"),
        *("'Barca' AS event_team", "1 AS is_goal"),
    )
    first_batch, second_batch = (
        stage(events.filter(f"id {op} {BATCH_SIZE}")) for op in ("<", ">=")
    )
    stored_totals = StoredTotals(spark, str(tmp_path))
    stored_totals.apply(0, first_batch, games)
    assert (
        BATCH_SIZE
        <= count_rows_read(spark, lambda: stored_totals.apply(1, second_batch, games))
        < 2.5 * BATCH_SIZE
    )
    assert rows_of(stored_totals.read()) == rows_of(team_totals(events, games))


def test_incremental_totals_match_single_batch_for_edge_case_games(spark, tmp_path):
    may, october = date(2021, 5, 1), date(2021, 10, 1)
    game_rows = [
        ("g", may),
        ("moved", may),
        ("moved", october),
        ("undated", None),
        (None, may),
    ]
    games = create_literal_df(spark, game_rows, "id_odsp string, date date")
    game_ids = ["g", "moved", "undated", "unknown", None]
    batches = [
        [],
        [(game_id, "al x", "Nordby", 1) for game_id in game_ids]
        + [("g", None, "Nordby", 1)],
        [("undated", "al x", None, None), ("unknown", "", "", 1)],
        [
            (game_id, "al x", team, 1)
            for game_id in game_ids
            for team in ("Barca", "Nordby", "Nordby")
        ],
    ]
    stored_totals = StoredTotals(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        stored_totals.apply(
            batch_id, create_literal_df(spark, rows, EVENTS_SCHEMA), games
        )
    player_events = create_literal_df(spark, sum(batches, []), EVENTS_SCHEMA).dropna(
        subset=["player"]
    )
    assert rows_of(stored_totals.read()) == rows_of(team_totals(player_events, games))
