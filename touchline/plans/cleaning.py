"""Jobs that clean the inputs: names, teams, measures and free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import measures, text
from touchline.plans.dataset import Dataset
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


def prepare_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with normalized player and club names and a last-name key."""
    return Dataset(spark, data_dir).roster


def prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with the player's initial and last-name keys and a normalized team name."""
    return Dataset(spark, data_dir).events


def save_prepared_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``prepared_roster`` table in ``output`` for downstream joins to the summary."""
    return Warehouse(spark, output).publish(
        "prepared_roster", prepare_roster(spark, data_dir)
    )


def saved_roster_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the match keys from ``prepared_roster`` in ``output``, building the table if missing."""
    warehouse = Warehouse(spark, output)
    if not warehouse.is_complete("prepared_roster"):
        warehouse.save("prepared_roster", prepare_roster(spark, data_dir))
    return warehouse.read("prepared_roster").select("id", "name", "last_name", "club")


def parse_roster_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each roster id's height, weight, value, wage and join date into numbers and dates."""
    parsed = {
        **measures.numeric_measures(),
        "joined_date": measures.joined_date(F.col("joined")),
    }
    return (
        read_table(spark, data_dir, "roster").withColumns(parsed).select("id", *parsed)
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's accent-folded text and the number of characters changed."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        text.fold_accents(F.col("text")).alias("folded"),
        text.count_accents(F.col("text")).alias("chars_changed"),
    )
