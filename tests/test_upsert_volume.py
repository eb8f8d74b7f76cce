"""Tests that upserts shuffle only events with duplicate keys, using synthetic events."""

import pyarrow.parquet as pq

from tests.support import rows_of, count_rows_read, measure_shuffle_bytes
from touchline.operators import stored_state
from touchline.sources.tables import create_literal_df
from touchline.streaming.backfill import backfill, catch_up
from touchline.streaming.jobs import CurrentEvents


def test_events_with_unique_keys_are_not_shuffled(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def generate_events(start, end):
        return spark.range(start, end).selectExpr(
            "id % 19900 AS id_event",
            "concat(sha2(string(id), 512), sha2(string(id), 384)) AS commentary",
            "timestampadd(MINUTE, id, timestamp_ntz'2022-01-01') AS received_at",
        )

    def run_job():
        job = CurrentEvents(spark, str(tmp_path))
        backfill(job.writer, generate_events(0, 20_000).union(generate_events(50, 150)))
        return rows_of(job.read())

    rows, shuffle_bytes = measure_shuffle_bytes(spark, run_job)
    assert rows == rows_of(generate_events(100, 20_000))
    assert shuffle_bytes < 60 * len(rows)


def test_batch_is_scanned_once_for_keys_and_once_in_full(spark, tmp_path):
    events = spark.range(10_000).selectExpr(
        "id % 9900 AS id_event", "id AS received_at"
    )
    events.write.parquet(str(tmp_path / "inbox"))
    job = CurrentEvents(spark, str(tmp_path / "job"))
    writer = job.writer(
        spark.readStream.schema(events.schema).parquet(str(tmp_path / "inbox"))
    )
    assert 10_000 <= count_rows_read(spark, lambda: catch_up(writer)) < 21_000
    assert rows_of(job.read()) == rows_of(events.filter("received_at >= 100"))
    stored_files = (tmp_path / "job").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in stored_files) == 9900


def test_upsert_handles_empty_batches_duplicates_and_nulls_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_state, "PARTS_PER_MERGE", 2)
    schema = "id_event bigint, received_at int, player string"
    source_dir = str(tmp_path / "inbox")
    duplicate_rows = [
        (1, 2, None),
        (1, 2, None),
        (1, 1, "old"),
        (None, None, "a"),
        (None, 1, ""),
    ]
    steps = [
        ([], []),
        (duplicate_rows, [(None, 1, ""), (1, 2, None)]),
        (
            [(1, 0, "older"), (2, None, "b")],
            [(None, 1, ""), (1, 2, None), (2, None, "b")],
        ),
    ]
    job = CurrentEvents(spark, str(tmp_path / "job"))
    for rows, expected in steps:
        create_literal_df(spark, rows, schema).write.mode("append").parquet(source_dir)
        catch_up(job.writer(spark.readStream.schema(schema).parquet(source_dir)))
        assert rows_of(job.read()) == expected
