"""Jobs that validate the inputs before record linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups, quality
from touchline.plans.dataset import Dataset
from touchline.sources.warehouse import Warehouse, unsorted_writes


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the three inputs with data quality issues that drop or inflate goals."""
    dataset = Dataset(spark, data_dir)
    return quality.build_quality_report(
        dataset.roster, dataset.table("match_events"), dataset.games
    )


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the event log into clean and quarantined events in a single write.

    Rows go to the ``part=clean`` and ``part=quarantine`` partitions of ``validated_events``,
    exposed as the views ``clean_events`` and ``quarantined_events``. A rerun replaces both
    atomically. Returns the status of every row, read back from the table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    partition_col = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    validated_df = quality.with_status(
        dataset.table("match_events"), dataset.games
    ).withColumn("part", partition_col)
    with unsorted_writes(spark, partitions=2):
        published_df = warehouse.publish("validated_events", validated_df, ["part"])
    from_clause = f"FROM {warehouse.sql_name('validated_events')} WHERE part"
    warehouse.define_view(
        "clean_events", f"SELECT * EXCEPT (status, part) {from_clause} = 'clean'"
    )
    warehouse.define_view(
        "quarantined_events", f"SELECT * EXCEPT (part) {from_clause} = 'quarantine'"
    )
    return published_df.select("id_event", "received_at", "status")


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the goals in the event log with each game's official score."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_scores(dataset.table("match_events"), dataset.games)


def lineup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the player names in each game's events with ``lineups`` and resolve misspellings."""
    dataset = Dataset(spark, data_dir)
    return lineups.reconcile_names(dataset.events, dataset.table("lineups"))
