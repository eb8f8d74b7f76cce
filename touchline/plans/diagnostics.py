"""Jobs that measure linkage quality and explain unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import attribution, link_quality
from touchline.plans.dataset import Dataset


def linkage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links each matching round adds and the players and ids still unmatched after it."""
    return link_quality.build_match_funnel(Dataset(spark, data_dir).linkage)


def doubtful_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspect links that may be false matches or double-count goals."""
    return link_quality.find_suspect_links(Dataset(spark, data_dir).linkage)


def link_precision_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-round precision and count true matches all rounds miss, using manual reviews."""
    dataset = Dataset(spark, data_dir)
    return link_quality.compute_precision_by_round(
        dataset.linkage, dataset.table("link_reviews")
    )


def link_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events and goals covered by links in each league and season."""
    dataset = Dataset(spark, data_dir)
    return attribution.compute_coverage_by_season(
        dataset.events, dataset.games, dataset.linkage
    )


def goal_attribution_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all logged goals as attributed once, multiple times, or not at all and why."""
    dataset = Dataset(spark, data_dir)
    return attribution.reconcile_goals(dataset.events, dataset.games, dataset.linkage)


def unmatched_player_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlinked players by cause: ambiguous, id taken, name format or not in the roster."""
    return link_quality.explain_unlinked_players(Dataset(spark, data_dir).linkage)


def unmatched_roster_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the roster players missing from the summary by cause."""
    return link_quality.explain_unsummarized_ids(Dataset(spark, data_dir).summary)


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name keys shared by multiple people, with their candidate pair and event row counts."""
    dataset = Dataset(spark, data_dir)
    return link_quality.find_ambiguous_keys(dataset.events, dataset.roster)


def team_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that appear in only one source, even after normalization."""
    dataset = Dataset(spark, data_dir)
    return link_quality.team_name_gaps(dataset.events, dataset.roster)


def team_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alias for each unmatched event team: its linked players' most common club."""
    return link_quality.suggest_team_aliases(Dataset(spark, data_dir).linkage)
