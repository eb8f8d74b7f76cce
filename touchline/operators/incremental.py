"""Incrementally update totals, links and the summary as new batches arrive.

Each batch is applied atomically, so a job that fails part-way can simply be retried. Only changes
are written, and previously processed raw events are never read again.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.families import get_name_families, filter_by_families
from touchline.operators.matching import Matcher, select_player_keys, select_roster_keys
from touchline.operators.stored_state import (
    UpsertTable,
    AppendTable,
    Step,
    StoredState,
    AggregateTable,
    null_safe_filter_join,
)
from touchline.operators.summary import (
    TOTAL_COLUMNS,
    appearances,
    compute_link_totals,
    team_totals,
    with_game_columns,
)
from touchline.sources.scratch import stage, temporary_staging

log = logging.getLogger(__name__)

_TEAM_KEY = ("player", "event_team")
_LINK_KEY = ("player", "id")
_APPEARANCE_KEY = ["id_odsp", "player"]
_TOTALS_TABLES = {
    "appearances": AppendTable(split_by=["quarter"], sort_by=["id_odsp"]),
    "team_totals": AggregateTable(
        _TEAM_KEY, ("sum_goals", "num_of_games", "own_games"), ["max_date"]
    ),
}


class StoredTotals:
    """Running ``team_totals`` over all batches of a stream, against a static games table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.state = StoredState(spark, folder, **_TOTALS_TABLES)

    def apply(self, batch_id: int, events: DataFrame, games: DataFrame) -> None:
        """Add a batch of prepared ``events``, skipping it if it has already been applied."""
        if not self.state.includes(batch_id):
            with self.state.change(batch=batch_id):
                _update_totals(self.state, events, games)

    def read(self) -> DataFrame:
        """Return the totals per player and team."""
        return self.state.read("team_totals")


class StoredLinks:
    """The standard links between all events processed so far and a static roster."""

    def __init__(self, spark: SparkSession, folder: str):
        self.state = StoredState(
            spark, folder, players=AppendTable(), links=UpsertTable(_LINK_KEY)
        )

    def apply(self, events: DataFrame, roster: DataFrame) -> None:
        """Relink the name families for which ``events`` contain a new (player, team) pair."""
        with self.state.change():
            incoming_players = select_player_keys(events).select(*_TEAM_KEY)
            known_players = self.state.read("players", like=incoming_players)
            new_players = self.state.add(
                "players",
                null_safe_filter_join(
                    incoming_players, known_players, _TEAM_KEY, "anti"
                ),
            )
            if self.state.exists("links") and new_players.isEmpty():
                return
            families = get_name_families(new_players, "player")
            players = filter_by_families(
                known_players.unionByName(new_players), "player", families
            )
            links = (
                Matcher(players, filter_by_families(roster, "name", families))
                .linkage()
                .links
            )
            _sync_table(
                self.state,
                "links",
                links,
                lambda df: filter_by_families(df, "player", families),
            )

    def read(self) -> DataFrame:
        """Return the links as ``(player, id, club, match_round)``."""
        return _drop_tombstones(self.state.read("links"))


class StoredSummary:
    """Each link's club and totals. Every refresh matches a full rebuild from the same inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.state = StoredState(
            spark,
            folder,
            **_TOTALS_TABLES,
            games=AppendTable(),
            roster=UpsertTable(["id"]),
            summary=UpsertTable(_LINK_KEY),
        )

    def exists(self) -> bool:
        """Return whether the summary has been refreshed at least once."""
        return self.state.exists("summary")

    @temporary_staging()
    def refresh(self, events: DataFrame, games: DataFrame, roster: DataFrame) -> None:
        """Ingest the new rows of the prepared feeds and link them to the current ``roster``.

        The state keeps a checkpoint per feed: the number of rows processed and their latest
        ``received_at``, the watermark. Only later rows are read. If a feed's row count shows that
        it also changed at or before the watermark, everything is rebuilt. Relinking is limited to
        the name families of new events, of the players in new games and of changed roster rows;
        it can delete rows as well as insert them.
        """
        feeds = {"events": events, "games": games}
        increments = {
            name: _read_new_rows(feed, self.state.progress.get(name))
            for name, feed in feeds.items()
        }
        if full_rebuild := None in increments.values():
            log.warning(
                "rebuilding %s: the feeds changed in what it covers", self.state.folder
            )
            increments = {
                name: _read_new_rows(feed, None) for name, feed in feeds.items()
            }
        (events, events_checkpoint), (games, games_checkpoint) = increments.values()

        with self.state.change(
            full_rebuild, events=events_checkpoint, games=games_checkpoint
        ):
            games = games.select("id_odsp", "date")
            stored_games = self.state.read("games", like=games)
            new_games = self.state.add("games", games)
            totals_delta = _update_totals(self.state, events, stored_games, new_games)
            roster_keys = select_roster_keys(roster)
            stored_roster_keys = self.state.read("roster", like=roster_keys)
            roster_changes = _sync_table(self.state, "roster", roster_keys)
            old_names = stored_roster_keys.join(roster_changes, "id", "semi").select(
                "name"
            )
            affected_names = (
                totals_delta.select("player")
                .union(roster_changes.select("name"))
                .union(old_names)
            )
            self._relink(get_name_families(affected_names, "player"), roster_keys)

    def read(self) -> DataFrame:
        """Return the summary without the roster attributes, which ``with_attributes`` can add."""
        return _drop_tombstones(self.state.read("summary"))

    def _relink(self, families: DataFrame, roster_keys: DataFrame) -> None:
        def filter_affected(df: DataFrame) -> DataFrame:
            return filter_by_families(df, "player", families)

        totals = self.state.read("team_totals", filter_affected)
        matcher = Matcher(totals, filter_by_families(roster_keys, "name", families))
        link_totals = compute_link_totals(
            matcher.linkage().scoped_links, matcher.from_log
        )
        _sync_table(
            self.state,
            "summary",
            link_totals.select("player", "id", "club", *TOTAL_COLUMNS),
            filter_affected,
        )


def _read_new_rows(
    feed: DataFrame, checkpoint: dict | None
) -> tuple[DataFrame, dict] | None:
    """Return the rows received after ``checkpoint``, along with the updated checkpoint.

    Return None if the checkpoint is inconsistent with the feed or has rows but no watermark.
    """
    # Keep the watermark as a string, since Python would treat a naive timestamp as local time.
    watermark, processed_count = (
        (checkpoint["through"], checkpoint["rows"]) if checkpoint else (None, 0)
    )
    is_new = F.col("received_at") > F.lit(watermark).cast("timestamp_ntz")
    new_rows = feed.filter(is_new) if watermark else feed
    new_count, new_watermark = new_rows.agg(
        F.count("*"), F.max("received_at").cast("string")
    ).first()
    if (
        watermark
        and feed.count() != processed_count + new_count
        or processed_count
        and not watermark
    ):
        return None
    return new_rows, {
        "through": new_watermark or watermark,
        "rows": processed_count + new_count,
    }


def _update_totals(
    state: StoredState,
    events: DataFrame,
    games: DataFrame,
    new_games: DataFrame | None = None,
) -> DataFrame:
    """Apply ``events`` and ``new_games`` to the state and return the ``team_totals`` delta.

    A game can span several batches or arrive after its events, so appearances are stored too,
    partitioned by the quarter of their game. Those affected by a batch are aggregated with and
    without it, and the difference is stored. Without ``new_games``, the games are assumed static.
    """
    all_games = games if new_games is None else games.unionByName(new_games)
    batch_appearances = appearances(events.dropna(subset=["player"]))
    with_quarter = with_game_columns(batch_appearances, all_games, "date").select(
        *batch_appearances.columns, _quarter()
    )
    stored = state.read("appearances", like=with_quarter)
    incoming = state.add("appearances", with_quarter)

    if new_games is None:
        # A static game is always stored under one quarter, so only shared quarters can match.
        partition_filter = _in_quarters_or_undated(
            _list_stored_quarters(stored) & _list_stored_quarters(incoming)
        )
        affected = stored.filter(partition_filter).join(
            incoming.filter(partition_filter), _APPEARANCE_KEY, "semi"
        )
    else:
        affected_game_ids = (
            incoming.select("id_odsp").union(new_games.select("id_odsp")).distinct()
        )
        games = stage(games.join(affected_game_ids, "id_odsp", "semi"))
        all_games = games.unionByName(new_games)
        candidates = stored.filter(
            _in_quarters_or_undated(games.agg(F.collect_set(_quarter())).first()[0])
        )
        in_new_games, in_other_games = (
            candidates.join(new_games, "id_odsp", how) for how in ("semi", "anti")
        )
        affected = in_new_games.unionByName(
            in_other_games.join(incoming, _APPEARANCE_KEY, "semi")
        )
    affected = stage(affected)

    totals_table = state.tables["team_totals"]
    retractions = team_totals(affected, games).withColumns(
        {name: -F.col(name) for name in totals_table.sums}
    )
    recomputed = team_totals(affected.unionByName(incoming), all_games)
    return state.add("team_totals", totals_table.combine([retractions, recomputed]))


def _quarter() -> Column:
    return (F.year("date") * 10 + F.quarter("date")).alias("quarter")


def _in_quarters_or_undated(quarters: Collection[int]) -> Column:
    return F.col("quarter").isNull() | F.col("quarter").isin(sorted(quarters))


def _list_stored_quarters(appearances_df: DataFrame) -> set[int]:
    """Return the quarters of stored appearances from their partition paths, reading no rows."""
    matches = (
        re.search(r"/quarter=(-?\d+)/[^/]+$", path)
        for path in appearances_df.inputFiles()
    )
    return {int(match[1]) for match in matches if match}


def _sync_table(
    state: StoredState,
    table_name: str,
    source_df: DataFrame,
    target_filter: Step = lambda df: df,
):
    """Sync a table, or the subset selected by ``target_filter``, to ``source_df``.

    Only the changes are written and returned: upserts, and tombstones for deleted rows.
    """
    changes = source_df.withColumn("removed", F.lit(False))
    if state.exists(table_name):
        stored = _drop_tombstones(state.read(table_name, target_filter))
        deleted = null_safe_filter_join(
            stored, source_df, state.tables[table_name].key, "anti"
        )
        changes = null_safe_filter_join(changes, stored, source_df.columns, "anti")
        changes = changes.unionByName(deleted.withColumn("removed", F.lit(True)))
    return state.add(table_name, changes)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("removed")).drop("removed")
