"""Jobs that update stored results incrementally instead of rebuilding them.

``output`` is the state directory; it defaults to a new directory in scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.incremental import StoredSummary
from touchline.operators.roster_updates import StoredRoster, compute_link_changes
from touchline.plans.dataset import Dataset
from touchline.sources.scratch import new_scratch_path


def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the roster and merge the ``roster_updates`` table into it."""
    dataset = Dataset(spark, data_dir)
    stored_roster = StoredRoster(spark, output or new_scratch_path(spark, "roster"))
    stored_roster.load(dataset.table("roster"))
    stored_roster.apply(dataset.table("roster_updates"))
    return stored_roster.read()


def link_changes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that are added, removed or changed by applying ``roster_updates``."""
    dataset = Dataset(spark, data_dir)
    return compute_link_changes(
        dataset.events, dataset.table("roster"), dataset.table("roster_updates")
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Incrementally refresh the stored summary with the rows added since the last run.

    The first run builds the summary from rows received before ``cutoff``, then adds the rest.
    """
    dataset = Dataset(spark, data_dir)
    summary = StoredSummary(spark, output or new_scratch_path(spark, "summary"))
    if not summary.exists():
        before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
        summary.refresh(
            dataset.events.filter(before_cutoff),
            dataset.games.filter(before_cutoff),
            dataset.roster,
        )
    summary.refresh(dataset.events, dataset.games, dataset.roster)
    return summary.read()
