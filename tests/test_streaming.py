"""Tests for streaming jobs and incremental state with out-of-order data, crashes and replays."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import worlds
from tests.support import assert_matches_sql, rows_of, table
from tests.worlds import make_events_df, make_roster_df
from touchline.operators.incremental import StoredLinks, StoredSummary
from touchline.operators.roster_updates import StoredRoster
from touchline.plans import linking_sql, streams, streams_sql, updates, updates_sql
from touchline.plans.dataset import Dataset
from touchline.sources import files
from touchline.sources.schemas import GAMES_SCHEMA, MATCH_EVENTS_SCHEMA
from touchline.streaming import backfill as deliveries
from touchline.streaming import jobs
from touchline.streaming.backfill import backfill, catch_up


@pytest.fixture
def data(spark, awkward_dir, shared_linkage):
    return Dataset(spark, awkward_dir)


def two_deliveries(rows):
    """Split rows into two random, uneven batches.

    The random split spreads duplicates and versions of a record across batches. The uneven
    weights make some players first appear in the second batch.
    """
    return rows.coalesce(1).randomSplit([1.0, 7.0], seed=1)


def write_and_read_stream(rows, source_dir):
    rows.write.mode("append").parquet(str(source_dir))
    return rows.sparkSession.readStream.schema(rows.schema).parquet(str(source_dir))


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


SINGLE_FEED_JOBS = {
    "current events": (
        lambda data, job_dir: jobs.CurrentEvents(data.spark, job_dir),
        streams_sql.CURRENT_EVENTS,
    ),
    "daily goals": (
        lambda data, job_dir: jobs.DailyTeamGoals(data.spark, job_dir),
        streams_sql.DAILY_TEAM_GOALS,
    ),
    "links": (
        lambda data, job_dir: jobs.Relinker(data.spark, job_dir, data.roster),
        linking_sql.ALL_LINKS,
    ),
    "player totals": (
        lambda data, job_dir: jobs.PlayerTotals(
            data.spark, job_dir, data.linkage.scoped_links, data.games
        ),
        streams_sql.LINK_TOTALS,
    ),
}


def crash_before_and_after_commit(run_query, monkeypatch):
    """Fail a batch once just before its commit and once just after, then rerun it to completion."""

    def failing_write_record(*args, original_write=files.write_record, **kwargs):
        if fail_after_commit:
            original_write(*args, **kwargs)
        raise OSError("stopped")

    for fail_after_commit in (False, True):
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(files, "write_record", failing_write_record)
            run_query()
    assert [progress.batchId for progress in run_query().recentProgress] == [1]


@pytest.mark.parametrize("name", SINGLE_FEED_JOBS)
def test_job_handles_out_of_order_data_and_commit_failures(
    data, tmp_path, monkeypatch, name
):
    (make_job, statement), job_dir = SINGLE_FEED_JOBS[name], str(tmp_path / "job")
    first_batch, second_batch = two_deliveries(data.table("match_events"))
    catch_up(
        make_job(data, job_dir).writer(
            write_and_read_stream(first_batch, tmp_path / "inbox")
        )
    )
    stream_df = write_and_read_stream(second_batch, tmp_path / "inbox")
    crash_before_and_after_commit(
        lambda: catch_up(make_job(data, job_dir).writer(stream_df)), monkeypatch
    )
    assert (
        assert_matches_sql(make_job(data, job_dir).read(), statement, data.data_dir) > 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_daily_team_goals, streams_sql.DAILY_TEAM_GOALS),
        (streams.stream_events_to_games, streams_sql.EVENTS_WITH_GAMES),
    ],
    ids=["daily goals", "events with games"],
)
def test_multi_year_backfill_in_reverse_order_drops_no_rows(
    spark, tiny_dir, monkeypatch, job, statement
):
    original_even_spans = deliveries.even_spans
    monkeypatch.setattr(
        deliveries, "even_spans", lambda *args: original_even_spans(*args)[::-1]
    )
    assert assert_matches_sql(job(spark, tiny_dir), statement, tiny_dir) > 0


@pytest.mark.parametrize("name", ["current events", "daily goals", "player totals"])
def test_single_row_batch_appends_one_row_per_table_without_rewrites(
    spark, data, tmp_path, name
):
    job = SINGLE_FEED_JOBS[name][0](data, str(tmp_path / "job"))
    events = data.table("match_events")
    catch_up(job.writer(write_and_read_stream(events, tmp_path / "inbox")))
    mtimes_before = get_parquet_mtimes(tmp_path / "job")
    new_event = {
        **events.dropna(subset=events.columns[:8]).first().asDict(),
        "id_event": -1,
    }
    catch_up(
        job.writer(
            write_and_read_stream(
                table(spark, MATCH_EVENTS_SCHEMA, [new_event]), tmp_path / "inbox"
            )
        )
    )
    mtimes_after = get_parquet_mtimes(tmp_path / "job")
    assert mtimes_before.items() < mtimes_after.items()
    new_files = [
        (path, pq.read_metadata(path).num_rows)
        for path in mtimes_after.keys() - mtimes_before.keys()
    ]
    table_names = [
        path.relative_to(tmp_path).parts[1]
        for path, num_rows in new_files
        for _ in range(num_rows)
    ]
    assert len(table_names) == len(set(table_names)) > 0


def test_state_read_is_pruned_to_batch_arrival_window(spark, tiny_dir, tmp_path):
    events = Dataset(spark, tiny_dir).table("match_events")
    job = jobs.DailyTeamGoals(spark, str(tmp_path))
    catch_up(job.writer(write_and_read_stream(events, tmp_path / "inbox")))
    pruned_df = job.state.read(
        "seen",
        jobs._build_arrival_window_filter(jobs._add_arrival_columns(events.limit(1))),
    )
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PartitionFilters: .*arrival_period.*PushedFilters: .*arrival_day", plan
    )
    assert 0 < pruned_df.count() < events.count() / 20


def test_backfill_loads_two_files_in_two_batches(spark, tiny_dir, monkeypatch):
    queries = []
    monkeypatch.setattr(
        streams, "catch_up", lambda writer: queries.append(catch_up(writer))
    )
    loaded_df = streams.stream_load_events(spark, tiny_dir)
    batch_sizes = [query.lastProgress.numInputRows for query in queries]
    assert (
        len(batch_sizes) == 2
        and all(batch_sizes)
        and sum(batch_sizes) == loaded_df.count()
    )


def test_backfill_emits_batches_in_arrival_order(data, tmp_path):
    def build_writer(events):
        writer = events.writeStream.option("checkpointLocation", str(tmp_path))
        return writer.foreachBatch(
            lambda batch_df, _: batches.append(rows_of(batch_df))
        )

    batches = []
    arrivals_df = data.events.select("received_at")
    backfill(build_writer, arrivals_df)
    assert len(batches) == 3 and sum(batches, []) == rows_of(arrivals_df)


def test_event_game_join_handles_out_of_order_data_and_commit_failures(
    spark, data, tmp_path, monkeypatch
):
    def build_writer(events, games):
        return job.writer(
            write_and_read_stream(events, tmp_path / "events"),
            write_and_read_stream(games, tmp_path / "games"),
        )

    job = jobs.EventsWithGames(spark, str(tmp_path / "job"))
    first_batch, second_batch = zip(
        *map(two_deliveries, [data.table("match_events"), data.games])
    )
    catch_up(build_writer(*first_batch))
    resumed_writer = build_writer(*second_batch)
    crash_before_and_after_commit(lambda: catch_up(resumed_writer), monkeypatch)
    assert (
        assert_matches_sql(job.read(), streams_sql.EVENTS_WITH_GAMES, data.data_dir) > 0
    )


def test_join_window_is_exact_across_dst_without_state_store(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    game_received_at = datetime(2021, 3, 28, 2, 30)
    week = timedelta(hours=168)
    offsets = [
        -week - timedelta.resolution,
        -week,
        week,
        week + timedelta.resolution,
        10 * week,
    ]
    events = [
        {"id_event": n, "id_odsp": "g", "received_at": game_received_at + offsets[n]}
        for n in range(5)
    ]
    games = [
        {"id_odsp": "g", "received_at": game_received_at},
        {**events[-1], "id_odsp": "later"},
    ]
    job = jobs.EventsWithGames(spark, str(tmp_path / "job"))
    writer = job.writer(
        write_and_read_stream(
            table(spark, MATCH_EVENTS_SCHEMA, events), tmp_path / "events"
        ),
        write_and_read_stream(table(spark, GAMES_SCHEMA, games), tmp_path / "games"),
    )
    assert not catch_up(writer).lastProgress.stateOperators
    assert rows_of(job.read(), "id_event") == [(1,), (2,)]


def test_ambiguous_new_player_retracts_link_until_team_disambiguates(spark, tmp_path):
    roster = make_roster_df(spark, (1, "M. Diaz", "Nordby"), (2, "Neyo", None))
    stored_links = StoredLinks(spark, str(tmp_path))
    steps = [
        ([("mario diaz", "Barca"), ("neyo", None)], [("mario diaz", 1, "Nordby", 3)]),
        ([("manuel diaz", "Barca")], []),
        ([("manuel diaz", "Barca"), ("neyo", None)], []),
        ([("manuel diaz", "Nordby")], [("manuel diaz", 1, "Nordby", 2)]),
    ]
    for events, expected in steps:
        stored_links.apply(make_events_df(spark, *events), roster)
        assert rows_of(stored_links.read()) == [*expected, ("neyo", 2, None, 1)]


def test_each_incremental_refresh_matches_full_rebuild(spark, tmp_path_factory, caplog):
    dataset = worlds.generate_edge_case_dataset(seed=1)
    output_dir = str(tmp_path_factory.mktemp("state"))

    def refresh_and_verify(days, **overrides):
        cutoff = worlds.START_TIME + timedelta(days)
        received_tables = {
            table_name: [
                row for row in dataset[table_name] if row["received_at"] < cutoff
            ]
            for table_name in ("match_events", "games")
        }
        data_dir = worlds.write(
            dataset | received_tables | overrides, tmp_path_factory.mktemp("tables")
        )
        refreshed_df = updates.summary_incremental_refresh(spark, data_dir, output_dir)
        assert (
            assert_matches_sql(refreshed_df, updates_sql.REFRESHED_SUMMARY, data_dir)
            > 0
        )

    refresh_and_verify(40)
    refresh_and_verify(55)
    refresh_and_verify(
        99,
        roster=worlds.generate_edge_case_dataset(seed=2)["roster"][:40]
        + dataset["roster"][50:],
    )
    assert "rebuilding" not in caplog.text
    refresh_and_verify(99, match_events=dataset["match_events"][100:])
    assert "rebuilding" in caplog.text


def test_refresh_with_unchanged_input_writes_no_rows(spark, data, tmp_path):
    stored_summary = StoredSummary(spark, str(tmp_path))
    stored_summary.refresh(data.events, data.games, data.roster)
    mtimes_before = get_parquet_mtimes(tmp_path)
    stored_summary.refresh(data.events, data.games, data.roster)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert not any(
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(tmp_path) - mtimes_before.keys()
    )
    assert (
        assert_matches_sql(
            stored_summary.read(), updates_sql.REFRESHED_SUMMARY, data.data_dir
        )
        > 0
    )


def test_new_roster_snapshot_replaces_stored_roster(
    spark, awkward_dir, tmp_path_factory
):
    new_dataset = worlds.generate_edge_case_dataset(seed=1) | {
        "roster": worlds.generate_edge_case_dataset(seed=2)["roster"][:90]
    }
    output_dir = str(tmp_path_factory.mktemp("state"))
    for data_dir in (
        awkward_dir,
        worlds.write(new_dataset, tmp_path_factory.mktemp("tables")),
    ):
        merged_df = updates.roster_upsert(spark, data_dir, output_dir)
        assert assert_matches_sql(merged_df, updates_sql.UPDATED_ROSTER, data_dir) > 0


def test_roster_updates_are_order_independent_and_idempotent(spark, data, tmp_path):
    stored_roster = StoredRoster(spark, str(tmp_path))
    first_batch, second_batch = two_deliveries(data.table("roster_updates"))
    stored_roster.apply(second_batch)
    stored_roster.load(data.table("roster"))
    for batch_df in (first_batch, second_batch):
        stored_roster.apply(batch_df)
    assert (
        assert_matches_sql(
            stored_roster.read(), updates_sql.UPDATED_ROSTER, data.data_dir
        )
        > 0
    )
