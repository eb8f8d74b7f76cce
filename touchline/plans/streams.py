"""Backfills that replay the stored tables through each streaming job in several batches.

The job stops after each batch and restarts from its checkpoint for the next. Results are written
to scratch storage; to run a job continuously on your own directory, use
``touchline.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.matching import select_roster_keys
from touchline.plans.dataset import Dataset
from touchline.sources.csv_files import unpack_archive, read_csv_stream
from touchline.sources.schemas import MATCH_EVENTS_SCHEMA
from touchline.sources.scratch import truncate_lineage, new_scratch_path
from touchline.sources.tables import read_table
from touchline.streaming import jobs
from touchline.streaming.backfill import (
    DEFAULT_NUM_DELIVERIES,
    backfill,
    catch_up,
    even_spans,
)


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived event CSV files exactly once as they arrive in a landing directory."""
    archive_df = read_table(spark, data_dir, "match_events_csv")
    job = jobs.EventLoader(spark, new_scratch_path(spark, "events"))
    landing_dir = new_scratch_path(spark, "inbox")
    file_names_df = archive_df.select("file_name").distinct()
    for batch_filter in even_spans(
        file_names_df, F.hash("file_name"), DEFAULT_NUM_DELIVERIES
    ):
        unpack_archive(
            archive_df.filter(batch_filter), MATCH_EVENTS_SCHEMA, landing_dir
        )
        catch_up(job.writer(read_csv_stream(spark, landing_dir, MATCH_EVENTS_SCHEMA)))
    return job.read()


def stream_event_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each event from a stream with duplicates and late corrections."""
    job = jobs.CurrentEvents(spark, new_scratch_path(spark, "current-events"))
    backfill(job.writer, read_table(spark, data_dir, "match_events"))
    return job.read()


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate goals, games and latest date per linked player from the stream."""
    dataset = Dataset(spark, data_dir)
    links_df = dataset.linkage.scoped_links
    job = jobs.PlayerTotals(
        spark, new_scratch_path(spark, "player-totals"), links_df, dataset.games
    )
    backfill(
        job.writer,
        _read_events(spark, data_dir, "id_odsp", "player", "event_team", "is_goal"),
    )
    return job.read()


def stream_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the links as new names and teams appear in the event stream."""
    roster_keys_df = truncate_lineage(
        select_roster_keys(Dataset(spark, data_dir).roster)
    )
    job = jobs.Relinker(spark, new_scratch_path(spark, "links"), roster_keys_df)
    backfill(job.writer, _read_events(spark, data_dir, "player", "event_team"))
    return job.read()


def stream_daily_team_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events and goals per team and day, counting late arrivals separately."""
    job = jobs.DailyTeamGoals(spark, new_scratch_path(spark, "daily"))
    backfill(
        job.writer,
        _read_events(spark, data_dir, "id_event", "event_ts", "event_team", "is_goal"),
    )
    return job.read()


def stream_events_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of events and game records received within a week of each other."""
    job = jobs.EventsWithGames(spark, new_scratch_path(spark, "joined"))
    events_df = _read_events(
        spark, data_dir, "id_event", "id_odsp", "player", "is_goal"
    )
    backfill(job.writer, events_df, read_table(spark, data_dir, "games"))
    return job.read()


def _read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events").select("received_at", *columns)
