"""Resumable build of the seven link tables and the player summary in a warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators import match_rules, matching, summary
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUT_TABLES = ("prepared_events", "games", "prepared_roster")
ROUND_TABLES = (
    "match_exact_name",
    "match_initial_team",
    "match_initial",
    "match_last_name",
)


class TableBuild:
    """Build eight tables in dependency order, reading upstream tables from the warehouse.

    Each completed table is labelled with ``build_id``, which should identify the inputs, for
    example by delivery date. A rerun with the same ID skips completed tables and resumes from the
    first that is missing, partially written or from another build. Without an ID, all tables are
    rebuilt.
    """

    def __init__(
        self,
        events: DataFrame,
        games: DataFrame,
        roster: DataFrame,
        warehouse: Warehouse,
        build_id: str | None = None,
    ):
        self.events = events
        self.games = games
        self.roster = roster
        self.warehouse = warehouse
        self.build_id = build_id or uuid.uuid4().hex
        self._totals = summary.team_totals(events, games)
        self.tables: dict[str, Callable[[], DataFrame]] = {
            "match_exact_name": lambda: self._match(match_rules.EXACT_NAME).drop(
                "club"
            ),
            "match_initial_team": lambda: self._match(
                match_rules.INITIAL_AND_TEAM, "match_exact_name"
            ),
            "claimed_links_two_rounds": lambda: self._pairs(
                "match_exact_name", "match_initial_team"
            ),
            "match_initial": lambda: self._match(
                match_rules.INITIAL, "claimed_links_two_rounds"
            ),
            "claimed_links_three_rounds": lambda: self._pairs(
                "claimed_links_two_rounds", "match_initial"
            ),
            "match_last_name": lambda: self._match(
                match_rules.LAST_NAME, "claimed_links_three_rounds"
            ),
            "unscoped_links": lambda: self._pairs(
                "match_exact_name", "match_initial", "match_last_name"
            ),
            "player_summary": self._summary,
        }

    def save_inputs(self) -> None:
        """Save the three inputs and the totals per player and team, and use them for the build.

        After the build has also run, it can be opened with ``SavedBuild``.
        """

        def materialize(name: str, df: DataFrame) -> DataFrame:
            if not self._is_finished(name):
                self.warehouse.save(name, df, label=self.build_id)
            return self.warehouse.read(name)

        inputs = zip(INPUT_TABLES, (self.events, self.games, self.roster))
        saved_inputs = run_concurrently(
            self.warehouse.spark, lambda args: materialize(*args), inputs
        )
        self.events, self.games, self.roster = saved_inputs
        self._totals = materialize(
            "team_totals", summary.team_totals(self.events, self.games)
        )

    def run(self, through: str = "player_summary") -> list[str]:
        """Update tables up to and including ``through``, and return the names of those built."""
        names = list(self.tables)
        built = []
        for name in names[: names.index(through) + 1]:
            if not built and self._is_finished(name):
                log.info("keeping %s", name)
                continue
            log.info("building %s", name)
            self.warehouse.save(name, self.tables[name](), label=self.build_id)
            built.append(name)
        return built

    def _is_finished(self, name: str) -> bool:
        return self.warehouse.label(name) == self.build_id

    @cached_property
    def _matcher(self) -> matching.Matcher:
        """The matcher, created lazily so the event log is scanned once and only when needed."""
        return matching.Matcher(self._totals, self.roster)

    def _match(
        self, match_round: match_rules.MatchRound, claimed_table: str | None = None
    ) -> DataFrame:
        claimed_links = self.warehouse.read(claimed_table) if claimed_table else None
        return self._matcher.match([match_round], claimed_links).drop("match_round")

    def _pairs(self, *names: str) -> DataFrame:
        tables = [self.warehouse.read(name).select("player", "id") for name in names]
        return reduce(DataFrame.unionByName, tables)

    def _summary(self) -> DataFrame:
        club_links = self.warehouse.read("match_initial_team").withColumnRenamed(
            "club", "scope"
        )
        links = club_links.unionByName(
            self._pairs("unscoped_links"), allowMissingColumns=True
        )
        totals = summary.compute_link_totals(links, self._matcher.from_log)
        return summary.with_attributes(totals, self.roster)


class SavedBuild:
    """A completed build and its inputs, loaded without rerunning matching or cleaning."""

    def __init__(self, warehouse: Warehouse):
        names = (*INPUT_TABLES, "team_totals", *ROUND_TABLES, "player_summary")
        labels = set(map(warehouse.label, names))
        if len(labels) > 1 or None in labels:
            raise FileNotFoundError(
                f"{warehouse.folder} holds no finished build with its inputs"
            )
        self.warehouse = warehouse
        self.events, self.games, self.roster = map(warehouse.read, INPUT_TABLES)
        self.team_totals = warehouse.read("team_totals")
        self.player_summary = warehouse.read("player_summary")

    @cached_property
    def summary(self) -> summary.Summary:
        """The saved summary, with its linkage reconstructed from the match tables."""
        round_links = [
            self.warehouse.read(name).select(
                "player", "id", F.lit(round_number).alias("match_round")
            )
            for round_number, name in enumerate(ROUND_TABLES, 1)
        ]
        links = reduce(DataFrame.union, round_links).join(self.roster, "id")
        linkage = matching.Linkage(
            matching.select_player_keys(self.team_totals),
            matching.select_roster_keys(self.roster),
            links.select("player", "id", "club", "match_round"),
        )
        return summary.Summary(self.player_summary, self.team_totals, linkage)
