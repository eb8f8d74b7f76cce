"""The standard matching cascade with a point-in-time team rule based on each game's date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import canonical_club
from touchline.operators.hot_keys import join_aggregate, skew_join
from touchline.operators.match_rules import EXACT_NAME, INITIAL, LAST_NAME
from touchline.operators.matching import Matcher
from touchline.operators.prepare import with_name_keys
from touchline.operators.summary import with_game_columns
from touchline.sources.scratch import stage

_NAME_CLUB_KEY = ["name", "club"]
_TEAM_ROUND = 2


def link_as_of_game_date(
    events: DataFrame, games: DataFrame, roster: DataFrame, history: DataFrame
) -> DataFrame:
    """Link prepared events to the prepared roster, using each id's club spells from ``history``.

    The team rule matches a transferred player at every club, with one row per club. For that rule,
    ``event_rows`` counts the matching rows at the club; for the others, all of the player's rows.
    """
    matcher = Matcher(_build_game_calendars(events, games), roster)
    exact_links = stage(matcher.match([EXACT_NAME]))
    team_links = stage(_link_by_team(matcher, exact_links, history))
    linked_pairs = exact_links.select("player", "id").union(
        team_links.select("player", "id")
    )
    fallback_links = matcher.match([INITIAL, LAST_NAME], linked_pairs)
    unscoped_links = exact_links.union(
        fallback_links.withColumn("match_round", F.col("match_round") + _TEAM_ROUND)
    )
    event_counts = matcher.from_log.groupBy("player").agg(
        F.sum("event_rows").alias("event_rows")
    )
    return unscoped_links.join(event_counts, "player").unionByName(team_links)


def build_club_spells(ids: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``id, name, club, from_date, to_date`` for each club spell.

    An id with no history gets one unbounded spell at its roster club.
    """
    club = canonical_club(F.col("club")).alias("club")
    spell = F.struct(club, "from_date", "to_date").alias("spell")
    recorded_spells = history.select("id", spell).distinct()
    club = F.when(F.col("spell").isNull(), F.col("club")).otherwise(F.col("spell.club"))
    return (
        join_aggregate(ids, recorded_spells, "id")
        .select("id", "name", club.alias("club"), "spell.from_date", "spell.to_date")
        .dropna(subset=_NAME_CLUB_KEY)
    )


def _build_game_calendars(events: DataFrame, games: DataFrame) -> DataFrame:
    """Return total ``event_rows`` and a ``days`` array of counts by date, per player and team."""
    per_game = (
        events.dropna(subset=["player"])
        .groupBy("id_odsp", "player", "event_team")
        .count()
    )
    day = F.when(F.col("date").isNotNull(), F.struct("date", "event_rows"))
    return (
        with_game_columns(per_game, games, "date")
        .groupBy("player", "event_team", "date")
        .agg(F.sum("count").alias("event_rows"))
        .groupBy("player", "event_team")
        .agg(F.sum("event_rows").alias("event_rows"), F.collect_list(day).alias("days"))
    )


def _link_by_team(
    matcher: Matcher, exact_links: DataFrame, history: DataFrame
) -> DataFrame:
    """Link each unlinked id that matches exactly one unlinked player to all players it matches.

    Uniqueness is checked using the min and max unlinked player per name, club and date, so only
    the ids that pass are joined to the player rows.
    """
    players = with_name_keys(matcher.from_log).withColumnRenamed("event_team", "club")
    spells = build_club_spells(matcher.ids.join(exact_links, "id", "anti"), history)
    spells = stage(spells.withColumn("lot", F.xxhash64("id")))
    candidate_bounds = (
        players.join(exact_links, "player", "anti")
        .select(*_NAME_CLUB_KEY, "player", F.explode("days.date").alias("date"))
        .groupBy(*_NAME_CLUB_KEY, "date")
        .agg(F.min("player").alias("first"), F.max("player").alias("last"))
        .groupBy(_NAME_CLUB_KEY)
        .agg(F.collect_list(F.struct("date", "first", "last")).alias("days"))
    )
    min_player = F.array_min(_days_within_spell()["first"])
    max_player = F.array_max(_days_within_spell()["last"])
    unambiguous_ids = (
        join_aggregate(spells, candidate_bounds, _NAME_CLUB_KEY, "inner")
        .groupBy("id")
        .agg((F.min(min_player) == F.max(max_player)).alias("has_one_player"))
        .filter("has_one_player")
    )
    return (
        skew_join(
            stage(spells.join(unambiguous_ids, "id", "semi")), players, _NAME_CLUB_KEY
        )
        .select("player", "id", "club", F.inline(_days_within_spell()))
        .distinct()
        .groupBy("player", "id", "club", F.lit(_TEAM_ROUND).alias("match_round"))
        .agg(F.sum("event_rows").alias("event_rows"))
    )


def _days_within_spell() -> Column:
    def is_within_spell(day: Column) -> Column:
        date = day["date"]
        return date.between(F.coalesce("from_date", date), F.coalesce("to_date", date))

    return F.filter("days", is_within_spell)
