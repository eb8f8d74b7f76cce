"""Diagnostics that show the effect of each name cleaning rule, for debugging unlinked names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import names
from touchline.functions.text import replace_each
from touchline.sources.tables import read_table

# Whitespace characters that are not treated as word separators when splitting a name.
NONSTANDARD_SPACES = "\t\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def names_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster name with its suffix and hyphens removed."""
    return _compute_rewrites(
        read_table(spark, data_dir, "roster"), "name", names.strip_name_noise
    )


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster name in the normalized form used to match event players."""
    return _compute_rewrites(
        read_table(spark, data_dir, "roster"), "name", names.normalize_name
    )


def club_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster club with aliases applied, to help detect matches inside a word."""
    return _compute_rewrites(
        read_table(spark, data_dir, "roster"), "club", names.canonical_club
    )


def team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event team with aliases applied."""
    return _compute_rewrites(
        _read_events(spark, data_dir), "event_team", names.canonical_team
    )


def initial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial-based join key for each event player."""
    return _compute_rewrites(_read_events(spark, data_dir), "player", names.initial_key)


def last_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-name join key for each event player."""
    return _compute_rewrites(
        _read_events(spark, data_dir), "player", names.last_name_key
    )


def players_with_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event player names with uppercase letters, which normalized roster names lack."""
    return _filter_changed(
        _compute_rewrites(_read_events(spark, data_dir), "player", F.lower)
    )


def players_with_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event player names with hyphens, which normalized roster names lack."""
    rewrites_df = _compute_rewrites(
        _read_events(spark, data_dir),
        "player",
        lambda player: replace_each(player, [("-", "")]),
    )
    return _filter_changed(rewrites_df)


def players_with_false_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event player names that contain tabs or non-breaking spaces."""
    rewrites_df = _compute_rewrites(
        _read_events(spark, data_dir),
        "player",
        lambda player: F.translate(
            player, NONSTANDARD_SPACES, " " * len(NONSTANDARD_SPACES)
        ),
    )
    return _filter_changed(rewrites_df)


def players_without_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event players with no initial: one word (``first_space`` 0) or a leading space (1)."""
    players_df = (
        _read_events(spark, data_dir)
        .groupBy("player")
        .agg(F.count("*").alias("row_count"))
    )
    return players_df.withColumn("first_space", F.instr("player", " ")).filter(
        "first_space <= 1"
    )


def roster_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roster ids per normalized initial, to show its low selectivity as a join key."""
    initial = F.substring(names.normalize_name(F.col("name")), 1, 1).alias("initial")
    return (
        read_table(spark, data_dir, "roster")
        .groupBy(initial)
        .agg(F.count("*").alias("ids"))
    )


def roster_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each normalized roster name as ``one_word``, ``initialled`` or ``full``."""
    normalized_name = names.normalize_name(F.col("name"))
    name_form = (
        F.when(~normalized_name.contains(" "), "one_word")
        .when(normalized_name == names.initial_key(normalized_name), "initialled")
        .when(normalized_name.isNotNull(), "full")
    )
    return read_table(spark, data_dir, "roster").select(
        "id", "name", name_form.alias("form")
    )


def roster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart label per id, such as "R. Lopo (Nordby)", to disambiguate shared names."""
    club = F.coalesce("club", F.lit("no club"))
    label = F.concat("name", F.lit(" ("), club, F.lit(")"))
    return read_table(spark, data_dir, "roster").select("id", label.alias("label"))


def all_team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the roster club and event team spellings, as a reference for defining aliases."""
    return (
        club_spellings(spark, data_dir)
        .withColumn("source", F.lit("roster"))
        .unionByName(
            team_spellings(spark, data_dir).withColumn("source", F.lit("events"))
        )
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def _compute_rewrites(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Count rows per distinct value (``written``) and apply ``rule`` to each (``rewritten``)."""
    counts_df = df.groupBy(F.col(column).alias("written")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.withColumn("rewritten", rule(F.col("written")))


def _filter_changed(rewrites_df: DataFrame) -> DataFrame:
    return rewrites_df.filter(F.col("written") != F.col("rewritten"))
