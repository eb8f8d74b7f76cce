"""Structured Streaming jobs that consume raw rows and persist their output under ``folder``.

``writer`` returns a configured ``DataStreamWriter`` for the caller to set a trigger on and start;
``read`` returns the current output. Checkpoints are stored in the same folder, so a restarted job
resumes where it stopped with exactly-once semantics.

Rows may arrive out of order and arbitrarily late. No job uses a watermark or keeps state on the
executors: state is persisted in tables, and each micro-batch reads only the days it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.names import canonical_team
from touchline.operators.hot_keys import skew_join
from touchline.operators.incremental import StoredLinks, StoredTotals
from touchline.operators.prepare import prepare_events
from touchline.operators.quality import DELIVERY_KEY
from touchline.operators.stored_state import (
    UpsertTable,
    AppendTable,
    Step,
    StoredState,
    AggregateTable,
)
from touchline.operators.summary import TOTAL_COLUMNS, compute_link_totals
from touchline.sources.scratch import stage, temporary_staging

_DAYS_PER_PARTITION = 64
_ARRIVAL_PARTITIONED_LOG = AppendTable(
    split_by=["arrival_period"], sort_by=["arrival_day"]
)


class EventLoader:
    """Prepare incoming events and append them to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writer(self, events: DataFrame) -> DataStreamWriter:
        writer = prepare_events(events).writeStream.format("parquet")
        return writer.options(
            path=f"{self.folder}/rows", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")


class CurrentEvents:
    """Upsert the latest version of each event, handling late and out-of-order corrections."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.state = StoredState(
            spark, folder, events=UpsertTable(["id_event"], ["received_at"])
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame) -> None:
            self.state.upsert("events", batch_df)

        return _build_idempotent_batch_writer(events, self.state, upsert_batch)

    def read(self) -> DataFrame:
        return self.state.read("events")


class PlayerTotals:
    """Maintain goals, games and latest date per link, using static ``scoped_links`` and games."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scoped_links: DataFrame,
        games: DataFrame,
    ):
        self.folder = folder
        self.scoped_links = scoped_links
        self.games = games
        self.totals = StoredTotals(spark, folder)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        def update_totals(batch_df: DataFrame, batch_id: int) -> None:
            self.totals.apply(batch_id, batch_df, self.games)

        return _build_foreach_batch_writer(
            prepare_events(events), self.folder, update_totals
        )

    def read(self) -> DataFrame:
        return compute_link_totals(self.scoped_links, self.totals.read()).select(
            "player", "id", *TOTAL_COLUMNS
        )


class Relinker:
    """Incrementally update links to a prepared roster, retracting any that become ambiguous."""

    def __init__(self, spark: SparkSession, folder: str, roster: DataFrame):
        self.folder = folder
        self.roster = roster
        self.links = StoredLinks(spark, folder)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        def update_links(batch_df: DataFrame, _: int) -> None:
            self.links.apply(batch_df, self.roster)

        return _build_foreach_batch_writer(
            prepare_events(events), self.folder, update_links
        )

    def read(self) -> DataFrame:
        return self.links.read()


class DailyTeamGoals:
    """Count deduplicated events and goals per team and day, with late rows counted separately.

    A row is late if it was received more than ``late_after_hours`` after its event time. Duplicates
    share the same ``received_at``, so each batch is deduplicated only against the keys stored for
    its own arrival days.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 24):
        self.late_after_hours = late_after_hours
        counts_table = AggregateTable(
            ["team", "day"], ["on_time_rows", "goals", "late_rows"], sort_by=["day"]
        )
        self.state = StoredState(
            spark, folder, seen=_ARRIVAL_PARTITIONED_LOG, counts=counts_table
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        is_late = F.col("received_at") > F.col("event_ts") + _hours_interval(
            self.late_after_hours
        )
        team_events = events.dropna(subset=["event_ts", "event_team"]).select(
            *DELIVERY_KEY,
            canonical_team(F.col("event_team")).alias("team"),
            F.col("event_ts").cast("date").alias("day"),
            is_late.alias("late"),
            "is_goal",
        )
        return _build_idempotent_batch_writer(
            _add_arrival_columns(team_events), self.state, self._count
        )

    def read(self) -> DataFrame:
        return self.state.read("counts")

    def _count(self, batch_df: DataFrame) -> None:
        seen_keys = self.state.read(
            "seen", _build_arrival_window_filter(batch_df), like=batch_df
        )
        new_events = stage(batch_df.distinct().join(seen_keys, DELIVERY_KEY, "anti"))
        self.state.add("seen", _add_arrival_columns(new_events.select(DELIVERY_KEY)))
        is_late = F.col("late")
        counts = new_events.groupBy("team", "day").agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(~is_late & (F.col("is_goal") == 1)).alias("goals"),
            F.count_if(is_late).alias("late_rows"),
        )
        self.state.add("counts", counts)


class EventsWithGames:
    """Join each event to its game if they were received within ``within_hours`` of each other.

    Either side may arrive first, and both are deduplicated. Both streams are logged by arrival
    day, and each batch is joined against the logged days within that window of its own arrivals.
    """

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 168):
        self.within_hours = within_hours
        self.state = StoredState(
            spark, folder, arrivals=_ARRIVAL_PARTITIONED_LOG, joined=AppendTable()
        )

    def writer(self, events: DataFrame, games: DataFrame) -> DataStreamWriter:
        events = events.select(*DELIVERY_KEY, "id_odsp", "player", "is_goal")
        games = games.select("id_odsp", "received_at", "date", "league")
        arrivals = events.withColumn("is_game", F.lit(False)).unionByName(
            games.withColumns({"is_game": F.lit(True), "id_event": F.lit(0)}), True
        )
        return _build_idempotent_batch_writer(
            _add_arrival_columns(arrivals.dropna(subset="id_odsp")),
            self.state,
            self._join,
        )

    def read(self) -> DataFrame:
        return self.state.read("joined")

    def _join(self, batch_df: DataFrame) -> None:
        window_filter = _build_arrival_window_filter(
            batch_df, reach=self.within_hours // 24 + 1
        )
        stored_arrivals = self.state.read("arrivals", window_filter, like=batch_df)
        new_arrivals = batch_df.distinct().join(
            stored_arrivals, ["is_game", "id_odsp", *DELIVERY_KEY], "anti"
        )
        arrivals = self.state.add("arrivals", new_arrivals).withColumn(
            "new", F.lit(True)
        )
        arrivals = arrivals.unionByName(stored_arrivals.withColumn("new", F.lit(False)))

        events = arrivals.filter(~F.col("is_game")).withColumn(
            "lot", F.xxhash64(*DELIVERY_KEY)
        )
        game_struct = F.struct("received_at", "date", "league", "new").alias("game")
        pairs = skew_join(
            events,
            arrivals.filter("is_game").select("id_odsp", game_struct),
            ["id_odsp"],
        )
        event_received_at = F.col("received_at")
        tolerance = _hours_interval(self.within_hours)
        in_window = F.col("game.received_at").between(
            event_received_at - tolerance, event_received_at + tolerance
        )
        output_columns = [
            *DELIVERY_KEY,
            "id_odsp",
            "player",
            "is_goal",
            "game.date",
            "game.league",
        ]
        self.state.add(
            "joined",
            pairs.filter(in_window & F.expr("new OR game.new")).select(output_columns),
        )


def _add_arrival_columns(df: DataFrame) -> DataFrame:
    """Add ``arrival_day`` (epoch day of ``received_at``) and partition key ``arrival_period``."""
    epoch_day = F.unix_date(F.col("received_at").cast("date"))
    return df.withColumns(
        {
            "arrival_day": epoch_day,
            "arrival_period": F.floor(epoch_day / _DAYS_PER_PARTITION),
        }
    )


def _build_arrival_window_filter(batch_df: DataFrame, reach: int = 0) -> Step:
    """Build a filter for stored rows within ``reach`` days of any arrival day in ``batch_df``."""
    batch_days = batch_df.agg(F.collect_set("arrival_day")).first()[0]
    days = sorted(
        {day + offset for day in batch_days for offset in range(-reach, reach + 1)}
    )
    values_by_column = {
        "arrival_day": days,
        "arrival_period": {day // _DAYS_PER_PARTITION for day in days},
    }
    predicates = [
        f"{name} IN ({', '.join(map(str, values))})"
        for name, values in values_by_column.items()
    ]
    return lambda df: df.filter(" AND ".join(predicates) if days else "false")


def _hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours:d} HOURS")


def _build_idempotent_batch_writer(
    stream_df: DataFrame, state: StoredState, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that applies each batch to ``state`` in one commit and skips replays."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state.includes(batch_id):
            with state.change(batch=batch_id):
                process_batch(batch_df)

    return _build_foreach_batch_writer(stream_df, state.folder, commit_batch)


def _build_foreach_batch_writer(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    writer = stream_df.writeStream.foreachBatch(temporary_staging()(process_batch))
    return writer.option("checkpointLocation", f"{folder}/checkpoint")
