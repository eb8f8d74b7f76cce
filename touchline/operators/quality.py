"""Detect data quality issues that undercount or overcount goals, and select the valid rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import join_aggregate, skew_join, get_latest_records
from touchline.operators.sieve import split_by_bloom_filter, split_possible_duplicates
from touchline.operators.summary import count_game_listings, with_game_columns
from touchline.sources.scratch import stage

# Placeholder values the event log uses for an unknown player.
PLAYER_PLACEHOLDERS = ("NA", "")

# Event rows with equal values in these columns are duplicates of the same delivery.
DELIVERY_KEY = ["id_event", "received_at"]

# Rejected row locations are broadcast up to this size; above it, a shuffle join is used.
MAX_BROADCAST_BYTES = 128 << 20

# Faults that cannot be detected from a single row, in order of precedence.
_CROSS_ROW_FAULTS = ("copy", "superseded", "no_game")
_ROW_LOCATION_KEY = ["file", "block", "offset"]
_ROWS_PER_BLOCK = 2048
_BYTES_PER_BLOCK, _BYTES_PER_PLACE = 200, 2


def split_roster(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a roster into rows with a valid id and rejected rows, the latter with a ``reason``.

    Exact duplicates are removed first. If different rows share an id, all of them are rejected.
    """
    rows = stage(roster.distinct())
    id_counts = rows.groupBy("id").count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select(
        "id", F.lit("id_repeated").alias("reason")
    )
    flagged_df = join_aggregate(rows, duplicate_ids, "id").withColumn(
        "reason", F.when(F.col("id").isNull(), "id_missing").otherwise(F.col("reason"))
    )
    is_valid = F.col("reason").isNull()
    return flagged_df.filter(is_valid).drop("reason"), flagged_df.filter(~is_valid)


def current_events(
    events: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` once for each event whose latest version meets ``condition``.

    Finding corrections shuffles only the ids and arrival times of the full log.
    """
    filtered_events = (
        events.filter(condition).select(*DELIVERY_KEY, *columns).distinct()
    )
    versions = filtered_events.join(_find_corrected_events(events), "id_event", "left")
    return versions.filter(~_is_superseded()).select("id_event", *columns)


def with_status(events: DataFrame, games: DataFrame) -> DataFrame:
    """Add a ``status`` to raw events read directly from files: "ok", or the rejection reason.

    Duplicates, superseded versions and unknown games are detected from a few narrow columns and
    indexed by file location, at two bytes per row. Full rows are read once and joined to the index.
    """
    row_index = F.col("_metadata.row_index")
    rows = events.select(
        "*",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.floor(row_index / _ROWS_PER_BLOCK).alias("block"),
        (row_index % _ROWS_PER_BLOCK).cast("short").alias("offset"),
    )
    faults = _locate_stale_rows(rows).unionByName(_locate_orphan_rows(rows, games))
    offset_aggs = [
        F.collect_list(F.when(F.col("fault") == fault, F.col("offset"))).alias(fault)
        for fault in _CROSS_ROW_FAULTS
    ]
    fault_index = stage(
        faults.groupBy("file", "block").agg(F.count("*").alias("places"), *offset_aggs)
    )
    estimated_bytes = F.zeroifnull(
        F.sum(_BYTES_PER_BLOCK + _BYTES_PER_PLACE * F.col("places"))
    )
    if fault_index.agg(estimated_bytes).first()[0] <= MAX_BROADCAST_BYTES:
        fault_index = F.broadcast(fault_index)
    fault_statuses = [
        F.when(F.array_contains(fault, F.col("offset")), fault)
        for fault in _CROSS_ROW_FAULTS
    ]
    status = F.coalesce(*fault_statuses, _row_status()).alias("status")
    return rows.join(fault_index, ["file", "block"], "left").select(
        *events.columns, status
    )


def build_quality_report(
    roster: DataFrame, events: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the failing and total row counts for each of the eleven data quality checks."""
    roster_counts = roster.groupBy("name").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("name").isNull()).alias("name_null"),
        F.count_if(F.col("club").isNull()).alias("club_null"),
        F.when(F.count("name") > 1, F.count("name")).alias("name_shared"),
    )
    game_counts = games.groupBy("id_odsp").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("date").isNull()).alias("date_null"),
        (F.count("*") - 1).alias("game_repeated"),
    )
    events_per_game = (
        events.groupBy("id_odsp")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("player").isNull()).alias("player_null"),
            F.count_if(F.col("player").isin(*PLAYER_PLACEHOLDERS)).alias(
                "player_placeholder"
            ),
            F.count_if(F.col("event_team").isNull()).alias("team_null"),
            F.count_if(_has_invalid_goal_flag()).alias("goal_flag_bad"),
        )
        .join(count_game_listings(games), "id_odsp", "left")
        .withColumn("game_missing", F.when(F.col("listings").isNull(), F.col("total")))
    )
    duplicate_counts = events.groupBy("id_event").agg(
        (F.count("*") - 1).alias("event_repeated")
    )
    event_counts = events_per_game.drop("id_odsp", "listings").unionByName(
        duplicate_counts.drop("id_event"), allowMissingColumns=True
    )
    reports = [
        _aggregate_checks("roster", roster_counts.drop("name")),
        _aggregate_checks("games", game_counts.drop("id_odsp")),
        _aggregate_checks("match_events", event_counts),
    ]
    return reduce(DataFrame.unionByName, reports)


def reconcile_scores(events: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each game's official score with its logged goals, after applying corrections."""
    event_versions = events.select(
        *DELIVERY_KEY,
        "id_odsp",
        F.when(F.col("is_goal") == 1, F.col("side")).alias("scoring_side"),
    )
    logged_goals = (
        get_latest_records(event_versions, ["id_event"], ["received_at"])
        .groupBy("id_odsp")
        .agg(
            F.count_if(F.col("scoring_side") == 1).alias("home"),
            F.count_if(F.col("scoring_side") == 2).alias("away"),
        )
    )
    home, away = F.col("home"), F.col("away")
    status = (
        F.when(home.isNull(), "no_events")
        .when(F.col("home_goals").isNull() | F.col("away_goals").isNull(), "no_score")
        .when((home == F.col("home_goals")) & (away == F.col("away_goals")), "agree")
        .otherwise("differ")
    )
    return (
        count_game_listings(games, "home_goals", "away_goals")
        .join(logged_goals, "id_odsp", "left")
        .select(
            "id_odsp",
            "home_goals",
            "away_goals",
            F.coalesce(home, F.lit(0)).alias("home_logged"),
            F.coalesce(away, F.lit(0)).alias("away_logged"),
            status.alias("status"),
        )
    )


def _locate_stale_rows(rows: DataFrame) -> DataFrame:
    """Return the location and ``fault`` of each duplicate or superseded row."""
    possible_duplicates, _ = split_possible_duplicates(
        rows.select(*DELIVERY_KEY, *_ROW_LOCATION_KEY), ["id_event"]
    )
    versions = stage(possible_duplicates).withColumn(
        "lot", F.xxhash64(*_ROW_LOCATION_KEY)
    )
    deliveries = versions.groupBy(DELIVERY_KEY).agg(
        F.count("*").alias("count"), F.min("lot").alias("original")
    )
    deliveries = stage(
        join_aggregate(deliveries, _find_corrected_events(versions), "id_event")
    )
    fault = F.when(F.col("lot") != F.col("original"), "copy").when(
        _is_superseded(), "superseded"
    )
    joined_df = skew_join(versions, deliveries, DELIVERY_KEY, sizes=deliveries)
    return joined_df.select(*_ROW_LOCATION_KEY, fault.alias("fault")).dropna(
        subset="fault"
    )


def _locate_orphan_rows(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Return the location and ``fault`` of each row whose game is null or unknown."""
    events_per_game = with_game_columns(rows.groupBy("id_odsp").count(), games)
    unknown_games = stage(events_per_game.filter(F.col("listings").isNull()))
    candidates, _ = split_by_bloom_filter(rows, unknown_games.select("id_odsp"))
    locations = candidates.select(
        "id_odsp", *_ROW_LOCATION_KEY, F.xxhash64(*_ROW_LOCATION_KEY).alias("lot")
    )
    orphans = skew_join(locations, unknown_games, ["id_odsp"], "semi", unknown_games)
    return orphans.select(*_ROW_LOCATION_KEY, F.lit("no_game").alias("fault"))


def _find_corrected_events(events: DataFrame) -> DataFrame:
    """Return events with multiple versions, with the latest arrival time as ``corrected_at``."""
    arrival_times = events.groupBy("id_event").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("corrected_at"),
    )
    return arrival_times.filter(F.col("first_at") < F.col("corrected_at")).drop(
        "first_at"
    )


def _is_superseded() -> Column:
    return F.coalesce(F.col("received_at") < F.col("corrected_at"), F.lit(False))


def _has_invalid_goal_flag() -> Column:
    return F.col("is_goal").isNull() | ~F.col("is_goal").isin(0, 1)


def _row_status() -> Column:
    """Return the first row-level validation failure, or "ok"."""
    player = F.col("player")
    return (
        F.when(player.isNull() | player.isin(*PLAYER_PLACEHOLDERS), "no_player")
        .when(F.col("event_team").isNull(), "no_team")
        .when(_has_invalid_goal_flag(), "bad_flag")
        .otherwise("ok")
    )


def _aggregate_checks(table_name: str, counts: DataFrame) -> DataFrame:
    """Sum ``total`` and each check column, then unpivot to one row per check."""
    totals = counts.agg(
        *[
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in counts.columns
        ]
    )
    return totals.unpivot("total", None, "check_name", "failing").select(
        F.lit(table_name).alias("table_name"), "check_name", "failing", "total"
    )
