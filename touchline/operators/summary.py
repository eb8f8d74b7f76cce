"""Build the player summary: roster attributes with goal and game totals for each link."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.hot_keys import join_aggregate
from touchline.operators.match_rules import STANDARD_CASCADE, MatchRound
from touchline.operators.matching import Linkage, Matcher
from touchline.sources.schemas import PROFILE_COLUMNS, RATING_COLUMNS

TOTAL_COLUMNS = ("sum_goals", "num_of_games", "max_date")


@dataclass(frozen=True)
class Summary:
    """The summary ``rows``, with the ``team_totals`` and ``linkage`` they were derived from."""

    rows: DataFrame
    team_totals: DataFrame
    linkage: Linkage


def summarize(
    events: DataFrame,
    games: DataFrame,
    roster: DataFrame,
    cascade: Sequence[MatchRound] = STANDARD_CASCADE,
) -> Summary:
    """Link prepared events to a prepared roster and aggregate each link's goals and games.

    The event log is scanned once: its totals include every player and team, so they are reused for
    matching. As a result, ``cascade`` can compare only the name keys and the team.
    """
    matcher = Matcher(team_totals(events, games), roster, cascade)
    totals = matcher.from_log
    linkage = matcher.linkage()
    rows = with_attributes(compute_link_totals(linkage.scoped_links, totals), roster)
    return Summary(rows, totals, linkage)


def count_game_listings(games: DataFrame, *columns: str) -> DataFrame:
    """Return one row per game with the given columns and ``listings``, its row count in ``games``."""
    return games.groupBy("id_odsp").agg(
        F.count("*").alias("listings"), *[F.max(name).alias(name) for name in columns]
    )


def with_game_columns(
    rows: DataFrame, games: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add ``listings`` and the given columns of each row's game, without duplicating rows."""
    return join_aggregate(rows, count_game_listings(games, *columns), "id_odsp", how)


def appearances(events: DataFrame) -> DataFrame:
    """Pre-aggregate ``is_goal`` per player, team and game. Downstream totals are unaffected."""
    return events.groupBy("id_odsp", "player", "event_team").agg(
        F.sum("is_goal").alias("is_goal")
    )


def team_totals(
    events: DataFrame, games: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate goals, games and latest date per player, team and ``by`` columns of ``games``.

    An event counts once per matching row in ``games``, so a duplicated game doubles its goals.
    A player with no matching games is kept, with a game count of zero.

    A name can appear for both teams in a game, so ``num_of_games`` is not additive across teams.
    ``own_games`` is additive: it counts each game under only one of the player's teams.
    """
    # The hash does not affect the grouping, but numbers sort much faster than strings.
    player_game_window = Window.partitionBy(
        F.xxhash64("id_odsp", "player"), "id_odsp", "player"
    )
    team_rank = F.row_number().over(player_game_window.orderBy("event_team"))
    return (
        with_game_columns(appearances(events), games, "date", *by)
        .withColumn("own_listing", F.when(team_rank == 1, F.col("listings")))
        .groupBy("player", "event_team", *by)
        .agg(
            F.sum(F.col("is_goal") * F.col("listings")).alias("sum_goals"),
            F.count("listings").alias("num_of_games"),
            F.count("own_listing").alias("own_games"),
            F.max("date").alias("max_date"),
        )
    )


def player_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll ``team_totals`` up to players, keeping those that have an event in a known game."""
    return (
        totals.filter(F.col("num_of_games") > 0)
        .groupBy("player", *by)
        .agg(
            F.sum("sum_goals").alias("sum_goals"),
            F.sum("own_games").alias("num_of_games"),
            F.max("max_date").alias("max_date"),
        )
    )


def compute_link_totals(
    scoped_links: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each link to the totals for its scope, dropping links with no event in a known game."""
    per_team = totals.filter(
        (F.col("num_of_games") > 0) & F.col("event_team").isNotNull()
    )
    per_scope = per_team.unionByName(
        player_totals(totals, by), allowMissingColumns=True
    ).select(F.col("player").alias("scorer"), "event_team", *by, *TOTAL_COLUMNS)
    join_condition = F.expr("player = scorer AND scope <=> event_team")
    return scoped_links.join(per_scope, join_condition).drop(
        "scorer", "scope", "event_team"
    )


def with_attributes(linked_totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the roster attributes. They are joined last to keep rows narrow in earlier steps."""
    attributes = ["club", *PROFILE_COLUMNS, *RATING_COLUMNS]
    return (
        linked_totals.select("player", "id", *TOTAL_COLUMNS)
        .join(roster.selectExpr("id", *attributes), "id")
        .selectExpr("player", "id", *attributes, *TOTAL_COLUMNS)
    )
