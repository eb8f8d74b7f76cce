"""Jobs that help resolve the players and ids left unmatched by the exact matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import candidate_graph, near_names
from touchline.operators.assignment import largest_pairing
from touchline.operators.elimination import link_by_elimination
from touchline.operators.matching import select_player_keys
from touchline.plans.dataset import Dataset


def fuzzy_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three candidate ids per unlinked player within a name edit distance of two."""
    return near_names.find_misspelling_candidates(Dataset(spark, data_dir).linkage)


def reordered_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate ids for unlinked players with reordered names or extra middle names."""
    return near_names.find_reordering_candidates(Dataset(spark, data_dir).linkage)


def match_by_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively link unmatched players who share a last name, by process of elimination."""
    return link_by_elimination(Dataset(spark, data_dir).linkage)


def largest_one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximum bipartite matching between unlinked players and ids."""
    return largest_pairing(Dataset(spark, data_dir).linkage)


def candidate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players and ids into connected components of candidate matches for manual review."""
    dataset = Dataset(spark, data_dir)
    return candidate_graph.find_candidate_clusters(
        select_player_keys(dataset.events), dataset.roster
    )
