"""Test that lineup names are shuffled only once, using synthetic names."""

from collections import Counter

from tests.support import rows_of, measure_shuffle_bytes
from touchline.operators.lineups import reconcile_names

NAME_BYTES = 128


def test_lineup_names_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lineups_df = spark.range(10_000).selectExpr(
        "id AS lineup_id",
        "string(id DIV 10) AS id_odsp",
        "sha2(string(id), 512) AS player",
        *("'Barca' AS team", "90 AS minutes"),
    )
    lineups_df = lineups_df.union(lineups_df.filter("lineup_id < 20"))
    events_df = lineups_df.selectExpr(
        *("lineup_id AS id_event", "id_odsp", "team AS event_team", "1 AS is_goal"),
        "if(lineup_id = 5, concat(player, 'x'), player) AS player",
        "timestamp_ntz'2022-01-01' AS received_at",
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows_of(
            reconcile_names(events_df, lineups_df), "status", "events", "goals"
        ),
    )
    assert Counter(rows) == {("listed", 1, 1): 9999, ("respelled", 1, 1): 1}
    assert shuffle_bytes < 3 * NAME_BYTES * len(rows)
