"""Analyses of roster attributes against goals. Every function takes the player summary as input.

Medians are exact. Spark computes them from a count per distinct total, so even the largest group
needs little memory. Sorts break ties by name, which also spreads skewed values across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.measures import euros, numeric_measures
from touchline.operators.hot_keys import top_n_per_group
from touchline.sources.schemas import RATING_COLUMNS

# Exclusive lower bounds for regular scorers (goals) and regular players (games).
REGULAR_GOALS_THRESHOLD = 10
REGULAR_GAMES_THRESHOLD = 10

# Default height and number of positions for reports.
TALL_HEIGHT = "6'5"
TOP_POSITIONS = 15


def filter_regular_scorers(
    summary: DataFrame, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Return the rows with more than ``above`` goals."""
    return summary.filter(F.col("sum_goals") > above)


def filter_regular_players(
    summary: DataFrame, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Return the rows with more than ``above`` games, adding a ``goals_per_game`` column."""
    return summary.filter(F.col("num_of_games") > above).withColumn(
        "goals_per_game", F.try_divide("sum_goals", "num_of_games")
    )


def pooled_goal_rate() -> Column:
    """Return a group's total goals divided by its total games, ignoring rows with null goals."""
    known_games = F.when(F.col("sum_goals").isNotNull(), F.col("num_of_games"))
    return F.try_divide(F.sum("sum_goals"), F.sum(known_games))


def median_goals_by_height(
    summary: DataFrame, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Return regular scorers' median goals per height, sorted as strings (5'10 precedes 5'2)."""
    return (
        filter_regular_scorers(summary, above)
        .groupBy("height")
        .agg(_median_goals())
        .orderBy("height")
    )


def goals_at_height(
    summary: DataFrame, height: str = TALL_HEIGHT, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Return the unbinned goal totals of regular scorers of the given height."""
    scorers = filter_regular_scorers(summary, above)
    return scorers.filter(F.col("height") == height).select("height", "sum_goals")


def top_positions(
    summary: DataFrame, count: int = TOP_POSITIONS, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Return the top positions by regular scorers' median goals, breaking ties by name."""
    medians = (
        filter_regular_scorers(summary, above).groupBy("position").agg(_median_goals())
    )
    return medians.orderBy(F.desc("median_goals"), "position").limit(count)


def goals_per_game(
    summary: DataFrame, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Return regular players sorted by goals per game, descending."""
    return (
        filter_regular_players(summary, above)
        .select("player", "sum_goals", "num_of_games", "goals_per_game")
        .orderBy(F.desc("goals_per_game"), "player")
    )


def club_goals_per_game(
    summary: DataFrame, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Sum regular players' goals per game for each roster club, sorted descending."""
    return (
        filter_regular_players(summary, above)
        .groupBy("club")
        .agg(F.sum("goals_per_game").alias("goals_per_game"))
        .orderBy(F.desc("goals_per_game"), "club")
    )


def goal_histogram_by_height(
    summary: DataFrame, bin_width: int = 5, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Count regular scorers per height and goal bin, with each bin's share within its height."""
    goals = F.col("sum_goals")
    bins = (
        filter_regular_scorers(summary, above)
        .groupBy(
            "height", (goals - (goals - (above + 1)) % bin_width).alias("bin_start")
        )
        .agg(F.count("*").alias("players"))
    )
    players_per_height = F.sum("players").over(Window.partitionBy("height"))
    return bins.withColumn("share", F.col("players") / players_per_height)


def goals_by_position_and_height(
    summary: DataFrame, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Cube regular scorers by position and height; ``level`` labels the grouping set."""
    level = F.get(
        F.lit(["both", "position", "height", "all"]), F.grouping_id().cast("int")
    )
    return (
        filter_regular_scorers(summary, above)
        .cube("position", "height")
        .agg(
            level.alias("level"),
            F.count("*").alias("players"),
            F.sum("sum_goals").alias("total_goals"),
            _median_goals(),
        )
        .select("level", "position", "height", "players", "total_goals", "median_goals")
    )


def goals_by_skill_band(
    summary: DataFrame, band_width: int = 10, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Aggregate regular players' goals per skill and rating band of ``band_width`` points."""
    rating = F.col("rating")
    return (
        filter_regular_players(summary, above)
        .unpivot(["sum_goals", "num_of_games"], list(RATING_COLUMNS), "skill", "rating")
        .dropna(subset=["sum_goals", "rating"])
        .groupBy("skill", (rating - F.pmod(rating, F.lit(band_width))).alias("band"))
        .agg(
            F.count("*").alias("players"),
            _median_goals(),
            pooled_goal_rate().alias("goals_per_game"),
        )
    )


def compute_skill_goal_correlations(
    summary: DataFrame, above: int = REGULAR_GAMES_THRESHOLD
) -> DataFrame:
    """Correlate each rating and measure with regular players' goals and goal rate (Pearson)."""
    measures = numeric_measures()
    attributes = [*RATING_COLUMNS, *measures]
    unpivoted = (
        filter_regular_players(summary, above)
        .withColumns(measures)
        .unpivot(["sum_goals", "goals_per_game"], attributes, "attribute", "reading")
        .dropna(subset=["sum_goals", "reading"])
    )
    all_attributes = summary.sparkSession.tvf.explode(F.lit(attributes)).toDF(
        "attribute"
    )
    return (
        unpivoted.unionByName(all_attributes, allowMissingColumns=True)
        .groupBy("attribute")
        .agg(
            F.count("reading").alias("n"),
            _safe_corr("reading", "sum_goals").alias("corr_goals"),
            _safe_corr("reading", "goals_per_game").alias("corr_rate"),
        )
    )


def rank_best_value_scorers(
    summary: DataFrame, top_n: int = 5, above: int = REGULAR_GOALS_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` regular scorers with the lowest wage per goal for each position."""
    paid_scorers = (
        filter_regular_scorers(summary, above)
        .withColumn("wage_eur", euros(F.col("wage")))
        .filter(F.col("position").isNotNull() & (F.col("wage_eur") > 0))
        .withColumn("wage_per_goal", F.try_divide("wage_eur", "sum_goals"))
    )
    return top_n_per_group(
        paid_scorers, ["position"], ["wage_per_goal", "id", "player"], top_n
    ).select(
        "position", "place", "player", "id", "sum_goals", "wage_eur", "wage_per_goal"
    )


def _median_goals() -> Column:
    return F.median("sum_goals").alias("median_goals")


def _safe_corr(x: str, y: str) -> Column:
    """Return the correlation, or null if either column is constant (built-in ``corr`` raises)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
