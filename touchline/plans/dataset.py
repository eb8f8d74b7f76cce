"""Access to the tables in a data directory and the intermediate results most jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.matching import Linkage, link
from touchline.operators.prepare import prepare_events, prepare_roster
from touchline.operators.summary import Summary, summarize
from touchline.operators.table_build import SavedBuild
from touchline.session import FORCE_SKEW_JOIN_KEY
from touchline.sources import files
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse, table_exists


class Dataset:
    """A directory with the tables ``roster``, ``match_events`` and ``games``, or a saved build.

    A saved build provides its persisted prepared inputs, links and summary, but no raw tables.
    Each property is computed on first access and cached for the lifetime of the object.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # The jobs rely on this setting, so default it for externally created sessions too.
        if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
            spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory as stored."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def roster(self) -> DataFrame:
        """The prepared roster."""
        return (
            self._build.roster if self._build else prepare_roster(self.table("roster"))
        )

    @cached_property
    def events(self) -> DataFrame:
        """The prepared event log, including duplicates and corrections."""
        return (
            self._build.events
            if self._build
            else prepare_events(self.table("match_events"))
        )

    @cached_property
    def games(self) -> DataFrame:
        """The games table, including duplicates."""
        return self._build.games if self._build else self.table("games")

    @cached_property
    def linkage(self) -> Linkage:
        """The standard linkage. Jobs that also need the summary should use ``summary.linkage``."""
        return self.summary.linkage if self._build else link(self.events, self.roster)

    @cached_property
    def summary(self) -> Summary:
        """The player summary based on the standard linkage."""
        if self._build:
            return self._build.summary
        return summarize(self.events, self.games, self.roster)

    @cached_property
    def _build(self) -> SavedBuild | None:
        has_raw_events = files.exists(
            self.spark, f"{self.data_dir}/match_events.parquet"
        )
        if has_raw_events or not table_exists(self.spark, self.data_dir, "team_totals"):
            return None
        return SavedBuild(Warehouse(self.spark, self.data_dir))
