"""Compute playing time from lineups and reconcile them with the event log.

``lineups`` has one row per delivery of an entry: ``lineup_id, id_odsp, player, team, minutes``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import canonical_team, normalize_name
from touchline.operators.analyses import REGULAR_GAMES_THRESHOLD
from touchline.operators.hot_keys import (
    HOT_ROWS,
    join_aggregate,
    top_n_per_group,
    get_latest_records,
    split_by_key_size,
    get_partition_count,
)
from touchline.operators.matching import Linkage
from touchline.operators.near_names import match_by_edit_distance
from touchline.operators.quality import DELIVERY_KEY, current_events
from touchline.operators.sieve import split_by_bloom_filter, split_possible_duplicates
from touchline.operators.summary import with_game_columns
from touchline.sources.scratch import stage

MINUTES_PER_GAME = 90

# Lineups with up to this many entries are compared exhaustively. Larger ones use blocking keys.
MAX_SMALL_LINEUP_SIZE = 64

_LINEUP_KEY = ["id_odsp", "event_team"]
_LINEUP_ENTRY_KEY = [*_LINEUP_KEY, "player"]


def compute_minutes_played(lineups: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``id_odsp, event_team, player, minutes`` for everyone who played in a known game.

    Entries delivered more than once are deduplicated to their latest version.
    """

    def select_played_entries(df: DataFrame) -> DataFrame:
        latest = get_latest_records(
            _prepare_lineup_entries(df), _LINEUP_ENTRY_KEY, ["lineup_id"]
        ).filter(F.col("minutes") > 0)
        return with_game_columns(latest, games, how="inner").select(
            *_LINEUP_ENTRY_KEY, "minutes"
        )

    return _apply_partitioned_by_game(lineups, select_played_entries)


def goals_per_ninety(
    events: DataFrame,
    games: DataFrame,
    lineups: DataFrame,
    linkage: Linkage,
    above: int = REGULAR_GAMES_THRESHOLD,
) -> DataFrame:
    """Return the links with more than ``above`` games, ordered by goals per 90 minutes played.

    Unlike the summary, this includes games in which the player has no event and deduplicates goals.
    """
    goals = (
        current_events(events, F.col("is_goal") == 1, _LINEUP_ENTRY_KEY)
        .groupBy(_LINEUP_ENTRY_KEY)
        .count()
    )
    per_team = _aggregate_playing_totals(
        compute_minutes_played(lineups, games), _apply_partitioned_by_game(stage(goals))
    )
    is_all_teams = F.grouping("event_team") == 1
    totals = (
        per_team.withColumnRenamed("player", "scorer")
        .groupingSets([["scorer", "event_team"], ["scorer"]], "scorer", "event_team")
        .agg(
            F.when(is_all_teams, F.sum("own_games"))
            .otherwise(F.sum("games"))
            .alias("games_played"),
            F.sum("minutes").alias("minutes"),
            F.sum("goals").alias("goals"),
        )
        .filter(F.col("games_played") > above)
    )
    rate = MINUTES_PER_GAME * F.col("goals") / F.col("minutes")
    return (
        linkage.scoped_links.join(
            totals, F.expr("player = scorer AND scope <=> event_team")
        )
        .select(
            "player",
            "id",
            "games_played",
            "minutes",
            "goals",
            rate.alias("goals_per_ninety"),
        )
        .orderBy(F.desc("goals_per_ninety"), "id", "player")
    )


def reconcile_names(
    events: DataFrame,
    lineups: DataFrame,
    max_edits: int = 2,
    short_sheet: int = MAX_SMALL_LINEUP_SIZE,
) -> DataFrame:
    """Check each name in a game's current events against its team's sheet.

    ``status`` is "no_sheet", "listed", "respelled" if one name on the sheet is nearest within
    ``max_edits`` after cleaning, "ambiguous" if several are, or "not_listed". ``sheet_name`` is the
    name as the sheet writes it, where that is known.

    Events and lines meet in a single shuffle. Only the names that are not listed as they stand,
    and the sheets of those, go any further.
    """
    entries = _prepare_lineup_entries(lineups).select(_LINEUP_ENTRY_KEY)
    name_counts = stage(_count_events_by_name(events, entries))
    unlisted = name_counts.filter(~F.col("listed"))
    candidate_entries, _ = split_by_bloom_filter(entries, unlisted.select(_LINEUP_KEY))
    candidate_entries = stage(candidate_entries)
    known_lineups = candidate_entries.groupBy(_LINEUP_KEY).agg(
        F.lit(True).alias("has_sheet")
    )
    unlisted = stage(join_aggregate(unlisted, known_lineups, _LINEUP_KEY))

    unmatched = unlisted.filter("has_sheet").select(_LINEUP_ENTRY_KEY)
    similar_names = _find_similar_lineup_names(
        unmatched, candidate_entries, max_edits, short_sheet
    )
    best_matches = (
        top_n_per_group(
            similar_names, _LINEUP_ENTRY_KEY, ["distance"], 1, keep_ties=True
        )
        .groupBy(_LINEUP_ENTRY_KEY)
        .agg(F.count_distinct("id").alias("nearest"), F.max("id").alias("written"))
    )
    status = (
        F.when(F.col("listed"), "listed")
        .when(F.col("has_sheet").isNull(), "no_sheet")
        .when(F.col("nearest").isNull(), "not_listed")
        .when(F.col("nearest") == 1, "respelled")
        .otherwise("ambiguous")
    )
    lineup_name = F.when(F.col("listed"), F.col("player")).when(
        F.col("nearest") == 1, F.col("written")
    )
    fuzzy_results = unlisted.join(best_matches, _LINEUP_ENTRY_KEY, "left")
    return fuzzy_results.unionByName(
        name_counts.filter("listed"), allowMissingColumns=True
    ).select(
        "id_odsp",
        F.col("event_team").alias("team"),
        *("player", "events", "goals"),
        status.alias("status"),
        lineup_name.alias("sheet_name"),
    )


def _prepare_lineup_entries(lineups: DataFrame) -> DataFrame:
    team = canonical_team(F.col("team")).alias("event_team")
    return lineups.select("id_odsp", team, "player", "minutes", "lineup_id").dropna(
        subset=_LINEUP_ENTRY_KEY
    )


def _apply_partitioned_by_game(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Apply ``transform`` to ``rows`` partitioned by game, so per-game work shares one shuffle.

    Games too large for one task are not repartitioned and rely on the shuffles in ``transform``.
    """
    regular_rows, skewed_rows = split_by_key_size(
        rows.dropna(subset="id_odsp"), "id_odsp", HOT_ROWS
    )
    # Each task sorts its rows for several steps, so use partitions of half the usual size.
    result = transform(
        regular_rows.repartition(2 * get_partition_count(rows), "id_odsp")
    )
    return result if skewed_rows is None else result.unionByName(transform(skewed_rows))


def _aggregate_playing_totals(played: DataFrame, goals: DataFrame) -> DataFrame:
    """Aggregate the ``played`` entries and their ``count`` of ``goals`` per player and team.

    A union preserves the inputs' partitioning by game, whereas a join would reshuffle both.
    A name can appear for both teams in a game; ``own_games`` counts that game for only one of them.
    """
    team_window = Window.partitionBy("id_odsp", "player").orderBy("event_team")
    goal_count = F.sum("count").over(
        team_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first_team = F.count("minutes").over(team_window) == 1
    return (
        played.unionByName(goals, allowMissingColumns=True)
        .withColumns({"goals": F.zeroifnull(goal_count), "own": is_first_team})
        .filter(F.col("minutes").isNotNull())
        .groupBy("player", "event_team")
        .agg(
            F.count("*").alias("games"),
            F.count_if("own").alias("own_games"),
            F.sum("minutes").alias("minutes"),
            F.sum("goals").alias("goals"),
        )
    )


def _count_events_by_name(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Count current ``events`` and ``goals`` per game, team and name, and flag ``listed`` names."""
    possible_duplicates, unique_events = split_possible_duplicates(
        events.select(*DELIVERY_KEY, *_LINEUP_ENTRY_KEY, "is_goal"), ["id_event"]
    )
    deduplicated = unique_events.unionByName(
        get_latest_records(possible_duplicates, ["id_event"], ["received_at"])
    )
    return (
        deduplicated.dropna(subset=_LINEUP_ENTRY_KEY)
        .select(*_LINEUP_ENTRY_KEY, "is_goal", F.lit(False).alias("on_sheet"))
        .unionByName(
            entries.withColumn("on_sheet", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(_LINEUP_ENTRY_KEY)
        .agg(
            F.count_if(~F.col("on_sheet")).alias("events"),
            F.count_if(F.col("is_goal") == 1).alias("goals"),
            F.bool_or("on_sheet").alias("listed"),
        )
        .filter(F.col("events") > 0)
    )


def _find_similar_lineup_names(
    unmatched: DataFrame, entries: DataFrame, max_edits: int, short_sheet: int
) -> DataFrame:
    """Return similar lineup names for each unmatched name, as ``id``, with their edit ``distance``.

    Duplicates in ``entries`` may produce duplicate matches.
    """
    unmatched = unmatched.withColumn("text", normalize_name(F.col("player")))
    lineup_names = entries.select(
        *_LINEUP_KEY,
        F.col("player").alias("id"),
        normalize_name(F.col("player")).alias("name"),
    )
    small_lineups, large_lineups = split_by_key_size(
        lineup_names, _LINEUP_KEY, short_sheet
    )
    distance = F.levenshtein("text", "name", max_edits)
    small_lineup_matches = (
        unmatched.join(small_lineups, _LINEUP_KEY)
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )
    if large_lineups is None:
        return small_lineup_matches
    large_lineups = stage(large_lineups.distinct())
    query_names = join_aggregate(
        unmatched.drop("player"),
        large_lineups.select(_LINEUP_KEY).distinct(),
        _LINEUP_KEY,
        "semi",
    ).distinct()
    large_lineup_matches = match_by_edit_distance(
        query_names, large_lineups, max_edits, places=2, within=_LINEUP_KEY
    )
    return small_lineup_matches.unionByName(
        unmatched.join(large_lineup_matches, [*_LINEUP_KEY, "text"])
    )
