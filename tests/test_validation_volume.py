"""Tests that validation avoids shuffling full rows, using synthetic events."""

from collections import Counter

from tests.support import assert_matches_sql, rows_of, measure_shuffle_bytes
from tests.worlds import make_games_df
from touchline.operators import quality
from touchline.plans import validation, validation_sql
from touchline.sources.schemas import MATCH_EVENTS_SCHEMA


def test_full_rows_are_not_shuffled(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = spark.range(20_000, numPartitions=2).selectExpr(
        "id % 19900 AS id_event",
        "if(id = 12345, 'unknown', 'g') AS id_odsp",
        *("'al x' AS player", "'Barca' AS event_team", "0 AS is_goal"),
        "concat(sha2(string(id % 19900), 512), sha2(string(id % 19900), 384)) AS commentary",
        "make_timestamp_ntz(2022, 1, if(id < 19960, 1, 2), 0, 0, 0) AS received_at",
    )
    events.to(MATCH_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/match_events.parquet")
    make_games_df(spark, ("g", None, None, 2021, "Barca")).write.parquet(
        f"{tmp_path}/games.parquet"
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows_of(validation.validate_events(spark, str(tmp_path)))
    )
    status_counts = Counter(status for *_, status in rows)
    assert status_counts == {"ok": 19_899, "copy": 60, "superseded": 40, "no_game": 1}
    assert shuffle_bytes < 50 * len(rows)


def test_statuses_are_unchanged_when_invalid_rows_exceed_broadcast_limit(
    spark, settings, awkward_dir, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(quality, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(quality, "_ROWS_PER_BLOCK", 7)
    statuses_df = validation.validate_events(spark, awkward_dir)
    assert (
        assert_matches_sql(statuses_df, validation_sql.EVENT_STATUSES, awkward_dir) > 0
    )
