"""Data profiling queries that check the input tables for volume, completeness and anomalies.

The tables are not deduplicated, so duplicates and corrected versions of a row are all counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.attribution import count_goals_by_position
from touchline.operators.hot_keys import join_aggregate, skew_join, with_salt
from touchline.operators.matching import select_player_keys
from touchline.operators.summary import count_game_listings, team_totals
from touchline.plans.dataset import Dataset


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the event log."""
    return Dataset(spark, data_dir).events.agg(F.count("*").alias("event_rows"))


def player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct event player names to be linked to the roster."""
    return Dataset(spark, data_dir).events.agg(
        F.count_distinct("player").alias("players")
    )


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event type, to help detect new or missing types."""
    events_df = Dataset(spark, data_dir).events
    return events_df.groupBy("event_type").agg(F.count("*").alias("event_rows"))


def busiest_players(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the players with the most events, which are the hot keys in joins on ``player``."""
    events_df = Dataset(spark, data_dir).events
    counts_df = events_df.groupBy("player").agg(F.count("*").alias("event_rows"))
    return counts_df.orderBy(F.desc("event_rows"), "player").limit(count)


def player_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct player-team pairs and their name keys, the only event data matching uses."""
    return select_player_keys(Dataset(spark, data_dir).events)


def teams_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct teams per player name; a high count indicates players sharing a name."""
    events_df = Dataset(spark, data_dir).events
    return events_df.groupBy("player").agg(
        F.count_distinct("event_team").alias("teams")
    )


def player_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals, games and latest date per player and team, including unlinked players."""
    dataset = Dataset(spark, data_dir)
    return team_totals(dataset.events, dataset.games).drop("own_games")


def team_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the goals in the event log for each team."""
    events_df = Dataset(spark, data_dir).events
    return events_df.groupBy("event_team").agg(F.sum("is_goal").alias("goals"))


def team_scoring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum players' goals per game by the team they played for, regardless of their current club."""
    goals_per_game = F.try_divide("sum_goals", "num_of_games")
    totals_df = player_team_totals(spark, data_dir)
    return totals_df.groupBy("event_team").agg(
        F.sum(goals_per_game).alias("goals_per_game")
    )


def conversion_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per shot zone, ignoring attempts with a null outcome."""
    attempts_df = Dataset(spark, data_dir).events.filter(
        F.col("event_type") == "attempt"
    )
    conversion_rate = F.try_divide(F.sum("is_goal"), F.count("is_goal"))
    return attempts_df.groupBy("shot_zone").agg(conversion_rate.alias("conversion"))


def goals_by_position_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked players' goals by season and roster position."""
    dataset = Dataset(spark, data_dir)
    return count_goals_by_position(
        dataset.events, dataset.games, dataset.linkage, dataset.roster
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in seconds between event time and arrival time for each event row."""
    events_df = Dataset(spark, data_dir).events.select(
        "id_event", "event_ts", "received_at"
    )
    return events_df.withColumn(
        "delay_seconds", F.timestamp_diff("SECOND", "event_ts", "received_at")
    )


def late_deliveries(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Return the event rows that arrived more than ``hours`` hours after their event time."""
    return delivery_delays(spark, data_dir).filter(
        F.col("delay_seconds") > hours * 3600
    )


def penalty_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals from the penalty spot, which inflate the taker's scoring rate."""
    events_df = Dataset(spark, data_dir).events
    penalties_df = events_df.filter(
        (F.col("is_goal") == 1) & (F.col("shot_zone") == "penalty_spot")
    )
    return penalties_df.select("id_event", "id_odsp", "event_team", "player")


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow and red cards, which count as an appearance even if the player had no shots."""
    events_df = Dataset(spark, data_dir).events
    cards_df = events_df.filter(F.col("event_type").isin("yellow_card", "red_card"))
    return cards_df.select("id_event", "id_odsp", "event_type", "player")


def events_without_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan events, which have no matching game and are excluded from the totals."""
    dataset = Dataset(spark, data_dir)
    salted_events_df = with_salt(
        dataset.events.select("id_event", "id_odsp", "player", "is_goal")
    )
    game_ids_df = dataset.games.select("id_odsp").dropna().distinct()
    return skew_join(salted_events_df, game_ids_df, ["id_odsp"], "anti").drop("lot")


def events_on_wrong_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home team events whose ``side`` is not 1 (home), including nulls."""
    dataset = Dataset(spark, data_dir)
    home_teams_df = (
        dataset.games.select("id_odsp", F.col("home_team").alias("event_team"))
        .dropna()
        .distinct()
    )
    non_home_df = dataset.table("match_events").filter(~F.col("side").eqNullSafe(1))
    non_home_df = with_salt(
        non_home_df.select("id_event", "id_odsp", "event_team", "side")
    )
    return skew_join(non_home_df, home_teams_df, ["id_odsp", "event_team"]).drop("lot")


def events_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event rows per game, with 0 for games missing from the event log."""
    dataset = Dataset(spark, data_dir)
    counts_df = dataset.events.groupBy("id_odsp").count()
    games_df = count_game_listings(dataset.games).join(counts_df, "id_odsp", "left")
    return games_df.select("id_odsp", F.zeroifnull("count").alias("event_rows"))


def games_by_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by their number of event rows; the low tail indicates partially logged games."""
    return (
        events_per_game(spark, data_dir)
        .groupBy("event_rows")
        .agg(F.count("*").alias("games"))
    )


def game_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total goals and home margin for each game row, to help detect mistyped scores."""
    home_goals = F.col("home_goals").cast("long")
    away_goals = F.col("away_goals")
    games_df = Dataset(spark, data_dir).games
    return games_df.select(
        "id_odsp",
        (home_goals + away_goals).alias("goals"),
        (home_goals - away_goals).alias("home_margin"),
    )


def repeated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated games, whose goals the summary counts once per game row."""
    return count_game_listings(Dataset(spark, data_dir).games).filter(
        F.col("listings") > 1
    )


def latest_game_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest game date per league, as a freshness check on the feed."""
    return (
        Dataset(spark, data_dir)
        .games.groupBy("league")
        .agg(F.max("date").alias("max_date"))
    )


def games_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct game rows, most recently received first."""
    return (
        Dataset(spark, data_dir)
        .games.distinct()
        .orderBy(F.desc("received_at"), "id_odsp")
    )


def squad_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster sorted by club and last name, as a reference for manual linking."""
    roster_df = Dataset(spark, data_dir).roster
    return roster_df.select("club", "last_name", "id", "name").orderBy(
        "club", "last_name", "id"
    )


def median_finishing_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median finishing per position; if strikers don't lead, columns are misaligned."""
    roster_df = Dataset(spark, data_dir).roster
    return roster_df.groupBy("position").agg(
        F.median("finishing").alias("median_finishing")
    )


def free_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster players with a null club, who cannot be matched on team."""
    return (
        Dataset(spark, data_dir)
        .roster.filter(F.col("club").isNull())
        .select("id", "name")
    )


def roster_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster players who share a normalized name and so cannot be linked by name alone."""
    roster_df = Dataset(spark, data_dir).roster
    duplicate_names_df = roster_df.groupBy("name").count().filter(F.col("count") > 1)
    return join_aggregate(roster_df, duplicate_names_df, "name", "left_semi").select(
        "id", "name", "club"
    )


def rows_due_for_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster rows that ``roster_updates`` will overwrite or delete."""
    dataset = Dataset(spark, data_dir)
    roster_df = dataset.table("roster")
    updated_ids_df = dataset.table("roster_updates").select("id").distinct()
    return roster_df.join(
        updated_ids_df, roster_df["id"] == updated_ids_df["id"]
    ).select(roster_df["*"])


def reviews_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``link_reviews`` to the roster to add the name and club needed to verify each pair."""
    dataset = Dataset(spark, data_dir)
    joined_df = dataset.table("link_reviews").join(dataset.table("roster"), "id")
    return joined_df.select("review_id", "player", "id", "name", "club", "is_match")


def reviews_of_unlinked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``link_reviews`` rows that could add a link, as both player and id are unlinked."""
    dataset = Dataset(spark, data_dir)
    links_df = dataset.linkage.links
    reviews_df = dataset.table("link_reviews")
    unlinked_df = reviews_df.join(links_df, "player", "left_anti").join(
        links_df, "id", "left_anti"
    )
    return unlinked_df.select(reviews_df.columns)
