"""Attribute events and goals to roster ids by joining the links back to the events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import (
    join_aggregate,
    top_n_per_group,
    skew_join,
    with_salt,
)
from touchline.operators.matching import Linkage
from touchline.operators.quality import DELIVERY_KEY, current_events
from touchline.operators.summary import count_game_listings, with_game_columns
from touchline.sources.scratch import stage

_TEAM_KEY = ("player", "event_team")


def join_on_player_and_team(
    df: DataFrame, per_team: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``player`` and ``event_team``, using null-safe equality for the team."""
    right = per_team.withColumnsRenamed(
        {"player": "its_player", "event_team": "its_team"}
    )
    join_condition = F.expr("player = its_player AND event_team <=> its_team")
    return df.join(right, join_condition, how).drop("its_player", "its_team")


def count_applicable_links(linkage: Linkage) -> DataFrame:
    """Count links per player and team as ``applying``, setting ``sole_id`` if there is only one."""
    return linkage.links_by_team.groupBy("player", "event_team").agg(
        F.count("*").alias("applying"),
        F.when(F.count("*") == 1, F.max("id")).alias("sole_id"),
    )


def expand_by_link(totals: DataFrame, linkage: Linkage) -> DataFrame:
    """Expand distinct player and team rows to one row per ``id`` with an applicable link.

    A name with thousands of ids at one club fans out, so a salted join spreads it across tasks.
    """
    salted = stage(totals).withColumn("lot", F.xxhash64(*totals.columns))
    links = linkage.links_by_team.select(*_TEAM_KEY, "id")
    return skew_join(salted, links, _TEAM_KEY).select(*totals.columns, "id")


def attribute_events(
    events: DataFrame, games: DataFrame, linkage: Linkage
) -> DataFrame:
    """Return each event with its season, once per applicable link or once with a null id if none.

    Salting handles skew from heavily duplicated events, very large games and names with many links.
    """
    df = with_salt(events.select(*DELIVERY_KEY, "id_odsp", *_TEAM_KEY, "is_goal"))
    seasons = count_game_listings(games.dropna(subset=["id_odsp"]), "season")
    for lookup, join_key in [
        (seasons, ["id_odsp"]),
        (linkage.links_by_team, _TEAM_KEY),
    ]:
        df = skew_join(df, lookup, join_key, "left", events.groupBy(*join_key).count())
    return df.select(
        *DELIVERY_KEY, "id_odsp", "season", "player", "is_goal", "id", "match_round"
    )


def count_goals_by_position(
    events: DataFrame, games: DataFrame, linkage: Linkage, roster: DataFrame
) -> DataFrame:
    """Count goals per season and roster position, once for each applicable link.

    Goals and links are pre-aggregated and their counts multiplied, so goal rows never fan out.
    """
    goals = (
        with_game_columns(
            _count_events_per_game(events.filter(F.col("is_goal") == 1)),
            games,
            "season",
        )
        .groupBy(*_TEAM_KEY, "season")
        .agg(F.sum("goals").alias("goals"))
    )
    links_with_position = linkage.links_by_team.join(
        roster.select("id", "position"), "id"
    )
    link_counts = links_with_position.groupBy(*_TEAM_KEY, "position").agg(
        F.count("*").alias("links")
    )
    return (
        join_on_player_and_team(goals, link_counts, "inner")
        .groupBy("season", "position")
        .agg(F.sum(F.col("goals") * F.col("links")).alias("goals"))
    )


def reconcile_goals(events: DataFrame, games: DataFrame, linkage: Linkage) -> DataFrame:
    """Count all goal rows by attribution ``outcome``, with the goals the summary ``credited``."""
    goals = (
        with_game_columns(
            _count_events_per_game(events.filter(F.col("is_goal") == 1)), games
        )
        .groupBy("player", "event_team", "listings")
        .agg(F.sum("goals").alias("goals"))
    )
    link_counts = linkage.links.groupBy("player").agg(F.count("*").alias("links"))
    outcome = (
        F.when(F.col("listings").isNull(), "no_game")
        .when(F.col("player").isNull(), "no_player")
        .when(F.col("links").isNull(), "unlinked")
        .when(F.col("applying").isNull(), "other_team")
        .when(F.col("applying") == 1, "once")
        .otherwise("several")
    )
    credited = F.zeroifnull(F.col("goals") * F.col("listings") * F.col("applying"))
    return (
        join_aggregate(
            join_on_player_and_team(goals, count_applicable_links(linkage)),
            link_counts,
            "player",
        )
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("goals").alias("goals"), F.sum(credited).alias("credited"))
    )


def compute_coverage_by_season(
    events: DataFrame, games: DataFrame, linkage: Linkage
) -> DataFrame:
    """Return total and linked event and goal counts per league and season."""
    counts = (
        with_game_columns(
            _count_events_per_game(events), games, "league", "season", how="inner"
        )
        .groupBy("player", "event_team", "league", "season")
        .agg(F.sum("event_rows").alias("event_rows"), F.sum("goals").alias("goals"))
    )
    is_linked = F.col("applying").isNotNull().cast("int")
    return (
        join_on_player_and_team(counts, count_applicable_links(linkage))
        .groupBy("league", "season")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.sum(F.col("event_rows") * is_linked).alias("linked_rows"),
            F.sum("goals").alias("goals"),
            F.sum(F.col("goals") * is_linked).alias("linked_goals"),
        )
        .withColumn("goal_share", F.try_divide("linked_goals", "goals"))
    )


def rank_season_top_scorers(
    events: DataFrame,
    games: DataFrame,
    linkage: Linkage,
    roster: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the top-scoring ids and their ``roster`` names per league and season, including ties.

    Unlike the summary, this deduplicates events (keeping the latest version) and games.
    """
    goal_events = current_events(
        events, F.col("is_goal") == 1, ["id_odsp", "player", "event_team"]
    )
    valid_games = games.dropna(subset=["league", "season"])
    goals_per_team = (
        with_game_columns(goal_events, valid_games, "league", "season", how="inner")
        .groupBy("player", "event_team", "league", "season")
        .count()
    )
    goals_per_id = (
        expand_by_link(goals_per_team, linkage)
        .groupBy("league", "season", "id")
        .agg(F.sum("count").alias("goals"))
    )
    order_by = [F.desc("goals")]
    top_scorers = top_n_per_group(
        goals_per_id, ["league", "season"], order_by, top_n, keep_ties=True
    )
    return top_scorers.join(roster.select("id", "name"), "id").select(
        "league", "season", "id", "name", "goals", "place"
    )


def _count_events_per_game(events: DataFrame) -> DataFrame:
    """Count event rows and goals per game, player and team, so duplicates never reach a join."""
    return events.groupBy("id_odsp", "player", "event_team").agg(
        F.count("*").alias("event_rows"),
        F.count_if(F.col("is_goal") == 1).alias("goals"),
    )
