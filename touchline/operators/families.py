"""Restrict a linkage to the name families affected by a change.

Links never cross families (see ``name_family``), so all other families are guaranteed unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import name_family
from touchline.sources.scratch import stage


def get_name_families(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct families of the names in ``column``."""
    return stage(df.select(name_family(F.col(column)).alias("family")).distinct())


def filter_by_families(df: DataFrame, column: str, families: DataFrame) -> DataFrame:
    """Return the rows whose name in ``column`` belongs to one of ``families``."""
    return df.join(families, name_family(F.col(column)) == F.col("family"), "left_semi")
