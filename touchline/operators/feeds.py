"""Load the three delimited feeds, each in its own format, and run the linkage pipeline on them."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.prepare import prepare_events, prepare_roster
from touchline.operators.quality import split_roster
from touchline.operators.table_build import TableBuild
from touchline.operators.type_inference import parse_strict, with_inferred_types
from touchline.sources import schemas
from touchline.sources.csv_files import (
    FIELD_OPTIONS,
    to_string_schema,
    read_csv,
    write_csv,
)
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TYPE_MODES = ("declared", "inferred", "text")


@dataclass(frozen=True)
class FeedFormat:
    """File format options for one feed.

    ``types`` are "declared" by the feed's schema, "inferred" from all values, or left as "text".
    Columns are resolved by position. With ``by_header`` they are resolved by name instead, ignoring
    order and case, and extra named columns are passed through; a header mismatch between files is
    then an error. ``multiline`` allows line breaks in quoted fields, but makes files
    non-splittable.
    """

    delimiter: str = ","
    header: bool = True
    types: str = "declared"
    by_header: bool = False
    multiline: bool = False
    timestamp_format: str = FIELD_OPTIONS["timestampNTZFormat"]

    def __post_init__(self):
        if self.types not in TYPE_MODES:
            raise ValueError(f"types must be one of {', '.join(TYPE_MODES)}")
        if self.by_header and not self.header:
            raise ValueError("columns cannot be found by name without a header")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a feed's raw rows. Malformed or empty fields become null."""
        if self.by_header:
            rows = read_csv(
                spark, path, inferSchema=False, enforceSchema=False, **self._options
            )
            rows = rows.drop(
                *[name for name in rows.columns if re.fullmatch(r"_c\d+", name)]
            )
            column_mapping = {
                name: name.lower()
                for name in rows.columns
                if name.lower() in schema.names
            }
            rows = rows.withColumnsRenamed(column_mapping)
            if self.types == "declared":
                typed_columns = {
                    name: self._typed(name, schema) for name in column_mapping.values()
                }
                rows = rows.withColumns(typed_columns)
        else:
            read_schema = (
                schema if self.types == "declared" else to_string_schema(schema)
            )
            rows = read_csv(spark, path, read_schema, **self._options)
        return with_inferred_types(rows) if self.types == "inferred" else rows

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` to a new folder in this format."""
        write_csv(rows, folder, **self._options)

    @property
    def _options(self) -> dict:
        return {
            "sep": self.delimiter,
            "header": self.header,
            "multiLine": self.multiline,
            "timestampNTZFormat": self.timestamp_format,
        }

    def _typed(self, name: str, schema: StructType) -> Column:
        data_type = schema[name].dataType.simpleString()
        if data_type != "timestamp_ntz":
            return parse_strict(F.col(name), data_type)
        options = {
            **FIELD_OPTIONS,
            "sep": "\x1f",
            "timestampNTZFormat": self.timestamp_format,
        }
        return F.from_csv(name, "time timestamp_ntz", options)["time"]


STANDARD_FORMAT = FeedFormat()


def load_roster(
    spark: SparkSession,
    path: str,
    view: str = "roster_feed",
    layout: FeedFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Read and prepare the roster feed, and register it as the temporary view ``view``."""
    return register_temp_view(
        prepare_roster(layout.read(spark, path, schemas.ROSTER_SCHEMA)), view
    )


def load_events(
    spark: SparkSession,
    path: str,
    view: str = "match_events_feed",
    layout: FeedFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Read and prepare the events feed, and register it as the temporary view ``view``."""
    return register_temp_view(
        prepare_events(layout.read(spark, path, schemas.MATCH_EVENTS_SCHEMA)), view
    )


def load_games(
    spark: SparkSession,
    path: str,
    view: str = "games_feed",
    layout: FeedFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Read the games feed and register it as the temporary view ``view``."""
    return register_temp_view(layout.read(spark, path, schemas.GAMES_SCHEMA), view)


def register_temp_view(rows: DataFrame, view: str) -> DataFrame:
    """Create or replace a temporary view over ``rows`` and return it as a DataFrame."""
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def build_from_files(
    roster_path: str,
    events_path: str,
    games_path: str,
    warehouse: Warehouse,
    build_id: str | None = None,
    formats: Mapping[str, FeedFormat] | None = None,
    save_inputs: bool = True,
) -> TableBuild:
    """Build the link tables and the summary in ``warehouse`` from the three delimited feeds.

    ``formats`` overrides the standard CSV format per feed; linking requires declared types. Roster
    rows without a valid id are excluded and quarantined in ``roster_set_aside``.
    """
    spark = warehouse.spark
    formats = dict.fromkeys(schemas.FEED_SCHEMAS, STANDARD_FORMAT) | dict(formats or {})
    if any(layout.types != "declared" for layout in formats.values()):
        raise ValueError("a build needs the declared types of its feeds")
    roster, invalid_roster = split_roster(
        load_roster(spark, roster_path, layout=formats["roster"])
    )
    quarantined_count = warehouse.publish("roster_set_aside", invalid_roster).count()
    if quarantined_count:
        log.warning(
            "%d roster rows set aside in %s",
            quarantined_count,
            warehouse.path("roster_set_aside"),
        )
    events = load_events(spark, events_path, layout=formats["match_events"])
    games = load_games(spark, games_path, layout=formats["games"])
    build = TableBuild(events, games, roster, warehouse, build_id)
    if save_inputs:
        build.save_inputs()
    build.run()
    return build


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's data type, row count, non-null count and distinct count."""
    string_values = F.array(
        *[F.col(f"`{name}`").cast("string") for name in rows.columns]
    )
    cells = rows.select(F.posexplode(string_values).alias("position", "text"))
    all_positions = rows.sparkSession.range(len(rows.columns), numPartitions=1).toDF(
        "position"
    )
    value_counts = (
        cells.groupBy("position", "text").count().unionByName(all_positions, True)
    )
    types = [data_type.removesuffix("_ntz") for _, data_type in rows.dtypes]
    position = F.col("position").cast("int")
    is_not_null = F.col("text").isNotNull()
    return value_counts.groupBy(
        F.get(F.lit(rows.columns), position).alias("column_name"),
        F.get(F.lit(types), position).alias("data_type"),
    ).agg(
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(is_not_null, F.col("count")))).alias("filled"),
        F.count("text").alias("distinct_values"),
    )
