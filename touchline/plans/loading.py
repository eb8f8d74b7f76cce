"""CSV feed ingestion jobs. Most read the ``<feed>_csv`` tables, which hold one row per CSV line."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.operators import feeds
from touchline.operators.feeds import FeedFormat
from touchline.operators.report_run import run_report
from touchline.operators.type_inference import infer_types
from touchline.sources.csv_files import read_csv, parse_archive_lines, unpack_archive
from touchline.sources.schemas import FEED_SCHEMAS
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse

# Unlike the standard feeds, exports can contain multiline fields and fractional seconds.
_export_format = partial(
    FeedFormat, multiline=True, timestamp_format="yyyy-MM-dd HH:mm:ss[.SSSSSS]"
)
EXPORT_FORMATS = {
    "roster": _export_format(delimiter=";", types="inferred"),
    "match_events": _export_format(delimiter="\t", header=False),
    "games": _export_format(delimiter="|", types="text"),
}

# Report name -> (label column, amount column, parameters), tuned for a small number of games.
DIGEST_REPORTS = {
    "top_positions": ("position", "median_goals", {"above": 1, "count": 5}),
    "goals_at_height": ("height", "sum_goals", {"height": "6'0", "above": 0}),
    "goals_per_game": ("player", "goals_per_game", {"above": 2}),
    "inspect_players": ("player", "sum_goals", {"players": ("rafael", "zelvinho")}),
    "unmatched_players": ("player", "sum_goals", {}),
}


def unpack_feed(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Extract a feed's CSV files to a scratch directory and return its path."""
    feed_dir = new_scratch_path(spark, feed)
    unpack_archive(
        read_table(spark, data_dir, f"{feed}_csv"), FEED_SCHEMAS[feed], feed_dir
    )
    return feed_dir


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and clean the roster CSV files, and register the ``roster_feed`` view."""
    return feeds.load_roster(spark, unpack_feed(spark, data_dir, "roster"))


def load_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, cast and clean the event CSV files, and register the ``match_events_feed`` view."""
    return feeds.load_events(spark, unpack_feed(spark, data_dir, "match_events"))


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and cast the games CSV files, and register the ``games_feed`` view."""
    return feeds.load_games(spark, unpack_feed(spark, data_dir, "games"))


def raw_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw roster CSV files with an inferred schema, so malformed values stay visible."""
    return read_csv(spark, unpack_feed(spark, data_dir, "roster"))


def squad_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster and count distinct ids per club by querying the ``roster_feed`` view."""
    load_roster(spark, data_dir)
    return spark.sql(
        "SELECT club, count(DISTINCT id) AS ids FROM roster_feed GROUP BY club"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column, to help detect columns with malformed values."""
    inferred_type_dfs = [
        infer_types(
            parse_archive_lines(read_table(spark, data_dir, f"{feed}_csv"), schema)
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, schema in FEED_SCHEMAS.items()
    ]
    return reduce(DataFrame.unionByName, inferred_type_dfs)


def files_to_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the seven link tables and the summary from the three CSV feeds; return the summary."""
    return _build(spark, data_dir, output, save_inputs=False).read("player_summary")


def report_from_saved_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build once from the CSV files, then run and union the digest reports on the saved tables."""
    warehouse_dir = _build(spark, data_dir, output, save_inputs=True).folder
    report_dfs = [
        run_report(spark, warehouse_dir, report, **parameters).select(
            F.lit(report).alias("report"),
            F.col(label_col).alias("label"),
            F.col(amount_col).cast("double").alias("amount"),
        )
        for report, (label_col, amount_col, parameters) in DIGEST_REPORTS.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def load_feed_with_options(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, FeedFormat] = EXPORT_FORMATS,
) -> DataFrame:
    """Export each table in its configured format, read it back, and profile its columns."""

    def profile_round_trip(feed: str) -> DataFrame:
        export_dir = new_scratch_path(spark, feed)
        formats[feed].write(read_table(spark, data_dir, feed), export_dir)
        reloaded_df = formats[feed].read(spark, export_dir, FEED_SCHEMAS[feed])
        return feeds.profile_columns(reloaded_df).select(F.lit(feed).alias("feed"), "*")

    return reduce(DataFrame.union, run_concurrently(spark, profile_round_trip, formats))


def _build(
    spark: SparkSession, data_dir: str, output: str | None, save_inputs: bool
) -> Warehouse:
    feed_dirs = run_concurrently(
        spark, partial(unpack_feed, spark, data_dir), FEED_SCHEMAS
    )
    warehouse = Warehouse(spark, output)
    feeds.build_from_files(*feed_dirs, warehouse, save_inputs=save_inputs)
    return warehouse
