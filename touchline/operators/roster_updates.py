"""Apply a change feed of roster inserts, updates and deletes, and compute its effect on links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators.families import get_name_families, filter_by_families
from touchline.operators.hot_keys import get_latest_records
from touchline.operators.matching import Matcher, select_player_keys
from touchline.operators.prepare import prepare_roster
from touchline.operators.stored_state import UpsertTable, AppendTable, StoredState
from touchline.sources.scratch import truncate_lineage

# The latest change per id takes precedence; ties go to the update that arrived last.
UPDATE_ORDER = ("changed_at", "update_id")


class StoredRoster:
    """A raw roster persisted as a table. Updates are idempotent and may arrive in any order.

    The latest full snapshot and the latest update per id are stored separately, so the snapshot
    can be replaced independently and a merge writes only its updates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.state = StoredState(
            spark, folder, base=AppendTable(), updates=UpsertTable(["id"], UPDATE_ORDER)
        )

    def load(self, roster: DataFrame) -> None:
        """Store a full snapshot, replacing any previous one. All updates take precedence over it."""
        with self.state.change():
            self.state.add("base", roster, replace=True)

    def apply(self, updates: DataFrame) -> None:
        """Merge updates, each either a full-row upsert or a delete."""
        with self.state.change():
            self.state.add("updates", get_latest_records(updates, ["id"], UPDATE_ORDER))

    def read(self) -> DataFrame:
        """Return the current roster. A full snapshot must have been loaded first."""
        base = self.state.read("base")
        return (
            _apply_updates(base, self.state.read("updates"))
            if self.state.exists("updates")
            else base
        )


def compute_link_changes(
    events: DataFrame, roster: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the standard links added, removed or changed by applying ``updates`` to a raw roster.

    Adding or removing a player can also affect others with the same name. The effect is limited to
    the name families of the updated rows, so only those are linked, before and after the updates.
    """
    roster = roster.select("id", "name", "club")
    updates = updates.select(*roster.columns, *UPDATE_ORDER, "removed")
    latest_updates = truncate_lineage(get_latest_records(updates, ["id"], UPDATE_ORDER))
    upserts = latest_updates.filter(~F.col("removed")).select(roster.columns)
    previous_rows = roster.join(latest_updates, "id", "left_semi")

    affected_families = get_name_families(
        prepare_roster(previous_rows.unionByName(upserts)), "name"
    )
    players = truncate_lineage(
        filter_by_families(
            truncate_lineage(select_player_keys(events)), "player", affected_families
        )
    )

    def compute_links(roster_df: DataFrame) -> DataFrame:
        affected_roster = filter_by_families(
            prepare_roster(roster_df), "name", affected_families
        )
        links = Matcher(players, affected_roster).linkage().links
        return links.select("player", "id", F.struct("match_round", "club"))

    old_links, new_links = run_concurrently(
        roster.sparkSession,
        compute_links,
        [roster, _apply_updates(roster, latest_updates)],
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    return (
        old_links.toDF("player", "id", "old")
        .join(new_links.toDF("player", "id", "new"), ["player", "id"], "full")
        .select(
            "player",
            "id",
            change_type.alias("change"),
            F.col("old.match_round").alias("old_round"),
            F.col("new.match_round").alias("new_round"),
            F.col("old.club").alias("old_club"),
            F.col("new.club").alias("new_club"),
        )
        .dropna(subset=["change"])
    )


def _apply_updates(roster: DataFrame, latest_updates: DataFrame) -> DataFrame:
    upserts = latest_updates.filter(~F.col("removed")).select(roster.columns)
    return roster.join(latest_updates, "id", "left_anti").unionByName(upserts)
