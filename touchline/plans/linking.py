"""Jobs that link event players to roster ids and build the player summary.

Jobs that accept ``output`` write their result there as a table named after the job, overwriting
any existing one, and return the saved table. If ``output`` is omitted, the table is written to
scratch storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import link_repair, match_rules, matching
from touchline.operators.dated_matching import link_as_of_game_date
from touchline.operators.hot_keys import get_latest_records
from touchline.operators.quality import DELIVERY_KEY
from touchline.operators.summary import (
    count_game_listings,
    compute_link_totals,
    summarize,
    with_attributes,
)
from touchline.plans.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def match_exact_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each player to a roster id on exact name, where the match is unique."""
    links = _get_round_links(spark, data_dir, match_rules.EXACT_NAME).drop("club")
    return Warehouse(spark, output).publish("match_exact_name", links)


def match_initial_team(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link on first initial, last name and team, disambiguating same-name players by club."""
    links = _get_round_links(spark, data_dir, match_rules.INITIAL_AND_TEAM)
    return Warehouse(spark, output).publish("match_initial_team", links)


def match_initial(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link unmatched players and ids on first initial and last name, if the match is one-to-one."""
    links = _get_round_links(spark, data_dir, match_rules.INITIAL)
    return Warehouse(spark, output).publish("match_initial", links)


def match_last_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link unmatched players and ids on last name alone, if the match is one-to-one."""
    links = _get_round_links(spark, data_dir, match_rules.LAST_NAME)
    return Warehouse(spark, output).publish("match_last_name", links)


def claimed_links_two_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the pairs already linked before the round that matches on initials without team."""
    links = _link_through_round(spark, data_dir, match_rules.INITIAL_AND_TEAM).links
    return Warehouse(spark, output).publish("claimed_links_two_rounds", _pairs(links))


def claimed_links_three_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the pairs already linked before the round that matches on last name."""
    links = _link_through_round(spark, data_dir, match_rules.INITIAL).links
    return Warehouse(spark, output).publish("claimed_links_three_rounds", _pairs(links))


def claimed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs linked by the full cascade, so that additional rules can exclude them."""
    return _pairs(Dataset(spark, data_dir).linkage.links)


def unscoped_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the links that apply regardless of the player's team."""
    links = Dataset(spark, data_dir).linkage.unscoped_links
    return Warehouse(spark, output).publish("unscoped_links", _pairs(links))


def match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links from the standard cascade, with their roster club and matching round."""
    return Dataset(spark, data_dir).linkage.links


def match_configured_rounds(
    spark: SparkSession,
    data_dir: str,
    cascade: Sequence[match_rules.MatchRound] = match_rules.STRICT_CASCADE,
) -> DataFrame:
    """Link using a custom cascade; the default links each player and id at most once."""
    dataset = Dataset(spark, data_dir)
    return matching.link(dataset.events, dataset.roster, cascade).links.drop("club")


def match_cleaned_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link after also normalizing event names, so matching ignores case, accents and hyphens."""
    dataset = Dataset(spark, data_dir)
    return matching.link_normalized_players(dataset.events, dataset.roster)


def links_as_of_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link using each player's club as of the game date, according to ``club_history``."""
    dataset = Dataset(spark, data_dir)
    return link_as_of_game_date(
        dataset.events, dataset.games, dataset.roster, dataset.table("club_history")
    )


def match_with_learned_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the standard cascade after mapping unmatched event teams to their players' clubs."""
    return link_repair.relink_with_learned_aliases(
        Dataset(spark, data_dir).linkage
    ).links


def links_with_manual_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``link_reviews`` to the standard links: drop rejected pairs and add confirmed ones."""
    dataset = Dataset(spark, data_dir)
    return link_repair.apply_manual_verdicts(
        dataset.linkage, dataset.table("link_reviews")
    )


def player_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the main output: roster attributes, goals, games and latest date per linked player."""
    return Warehouse(spark, output).publish(
        "player_summary", Dataset(spark, data_dir).summary.rows
    )


def unscoped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows whose totals cover all of a player's teams."""
    return _build_summary_subset(spark, data_dir, F.col("scope").isNull())


def team_scoped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows whose totals cover only the games played for the linked club."""
    return _build_summary_subset(spark, data_dir, F.col("scope").isNotNull())


def deduplicated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player summary from deduplicated games and the latest version of each event."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events.select(
        *DELIVERY_KEY, "id_odsp", "player", "event_team", "is_goal"
    )
    games = count_game_listings(dataset.games, "date")
    return summarize(
        get_latest_records(events, ["id_event"], ["received_at"]), games, dataset.roster
    ).rows


def _build_summary_subset(
    spark: SparkSession, data_dir: str, link_filter: Column
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    links = dataset.summary.linkage.scoped_links.filter(link_filter)
    return with_attributes(
        compute_link_totals(links, dataset.summary.team_totals), dataset.roster
    )


def _link_through_round(
    spark: SparkSession, data_dir: str, last_round: match_rules.MatchRound
) -> matching.Linkage:
    dataset = Dataset(spark, data_dir)
    cascade = match_rules.STANDARD_CASCADE
    return matching.link(
        dataset.events, dataset.roster, cascade[: cascade.index(last_round) + 1]
    )


def _get_round_links(
    spark: SparkSession, data_dir: str, match_round: match_rules.MatchRound
) -> DataFrame:
    linkage = _link_through_round(spark, data_dir, match_round)
    return linkage.links.filter(F.col("match_round") == len(linkage.cascade)).drop(
        "match_round"
    )


def _pairs(links: DataFrame) -> DataFrame:
    return links.select("player", "id")
