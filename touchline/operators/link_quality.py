"""Linkage quality reports: results per round, suspect links and reasons for unlinked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import normalize_name, normalized_last_name
from touchline.operators.hot_keys import join_aggregate
from touchline.operators.matching import Linkage
from touchline.operators.prepare import with_name_keys
from touchline.operators.summary import Summary


def build_match_funnel(linkage: Linkage) -> DataFrame:
    """Count each matching round's links, players and ids, and those still unlinked after it."""
    round_numbers = F.sequence(F.lit(1), F.lit(len(linkage.cascade)))

    def build_round_flags(entities: DataFrame, entity_col: str) -> DataFrame:
        return (
            _union_by_name(entities.select(entity_col), linkage.links)
            .groupBy(entity_col)
            .agg(F.collect_set("match_round").alias("linked_in"))
            .select("linked_in", F.explode(round_numbers).alias("match_round"))
            .select(
                "match_round",
                F.array_contains("linked_in", F.col("match_round")).alias(
                    f"{entity_col}s"
                ),
                F.forall("linked_in", lambda n: n > F.col("match_round")).alias(
                    f"{entity_col}s_left"
                ),
            )
        )

    flags = _union_by_name(
        linkage.links.sparkSession.tvf.explode(round_numbers).toDF("match_round"),
        linkage.links.select("match_round", F.lit(True).alias("links")),
        build_round_flags(linkage.players, "player"),
        build_round_flags(linkage.ids, "id"),
    )
    flag_cols = ("links", "players", "ids", "players_left", "ids_left")
    counts = flags.groupBy("match_round").agg(
        *[F.count_if(name).alias(name) for name in flag_cols]
    )
    return counts.orderBy("match_round")


def find_suspect_links(linkage: Linkage) -> DataFrame:
    """Return the links that may be false matches or double-count goals, with a flag per reason."""
    links = linkage.scoped_links
    player_teams = linkage.players.groupBy(
        "player", F.col("event_team").alias("club")
    ).agg(F.lit(True).alias("seen_at_club"))
    per_id = links.groupBy("id").agg(F.count("*").alias("of_id"))
    per_scope = links.groupBy("player", "scope").agg(F.count("*").alias("of_scope"))
    per_player = links.groupBy("player").agg(
        F.count("*").alias("of_player"),
        F.bool_or(F.col("scope").isNull()).alias("any_unscoped"),
    )
    enriched = join_aggregate(
        links.join(linkage.ids.select("id", "name"), "id"), per_id, "id"
    )
    enriched = join_aggregate(enriched, player_teams, ["player", "club"])
    enriched = join_aggregate(enriched, per_scope, ["player", "scope"])
    enriched = join_aggregate(enriched, per_player, "player")

    player, name = F.col("player"), F.col("name")
    flags = {
        "never_at_club": F.col("seen_at_club").isNull(),
        "initials_differ": player.contains(" ")
        & name.contains(" ")
        & (player.substr(1, 1) != name.substr(1, 1)),
        "id_shared": F.col("of_id") > 1,
        "events_shared": (F.zeroifnull("of_scope") > 1)
        | (F.col("any_unscoped") & (F.col("of_player") > 1)),
    }
    flagged = enriched.withColumns(flags).filter(F.greatest(*flags))
    return flagged.select("player", "id", "match_round", *flags)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` per manually reviewed pair: 1 for a match, 0 otherwise."""
    valid_reviews = reviews.filter(F.col("is_match").isin(0, 1))
    return valid_reviews.groupBy("player", "id").agg(
        F.max_by("is_match", "review_id").alias("verdict")
    )


def compute_precision_by_round(linkage: Linkage, reviews: DataFrame) -> DataFrame:
    """Compute the share of manually reviewed pairs that were confirmed, per matching round.

    Each pair's latest verdict is used. Reviewed pairs without a link are reported under
    ``match_round`` 0, where a confirmation is a false negative of the cascade.
    """
    return (
        get_latest_verdicts(reviews)
        .join(linkage.links, ["player", "id"], "left")
        .groupBy(F.zeroifnull("match_round").alias("match_round"))
        .agg(F.count("*").alias("judged"), F.sum("verdict").alias("confirmed"))
        .withColumn("confirmed_share", F.col("confirmed") / F.col("judged"))
    )


def explain_unlinked_players(linkage: Linkage) -> DataFrame:
    """Explain why each unlinked player has no id, based on the records sharing its last name."""
    players = linkage.unlinked_players.select("player", "last_name").distinct()
    last_name_counts = _count_by_last_name(linkage)
    roster_last_names = linkage.ids.groupBy(F.col("last_name").alias("cleaned")).agg(
        F.lit(True).alias("cleaned_is_known")
    )
    players = players.withColumn(
        "cleaned", normalized_last_name(normalize_name(F.col("player")))
    )
    reason = (
        F.when(F.col("free_ids") > 0, "ambiguous")
        .when(F.col("namesake_ids") > 0, "taken")
        .when(F.col("cleaned_is_known"), "name_format")
        .otherwise("not_in_roster")
    )
    return join_aggregate(
        join_aggregate(players, last_name_counts, "last_name"),
        roster_last_names,
        "cleaned",
    ).select(
        "player",
        "namesake_ids",
        "free_ids",
        (F.col("free_players") - 1).alias("rivals"),
        reason.alias("reason"),
    )


def explain_unsummarized_ids(summary: Summary) -> DataFrame:
    """Explain each roster id missing from the summary, and flag whether its club has events."""
    linkage = summary.linkage
    linked_ids = linkage.links.groupBy("id").agg(F.lit(True).alias("is_linked"))
    event_teams = summary.team_totals.groupBy(F.col("event_team").alias("club")).agg(
        F.lit(True).alias("club_in_events")
    )
    missing = join_aggregate(
        linkage.ids.join(summary.rows, "id", "left_anti"), linked_ids, "id"
    )
    missing = join_aggregate(
        join_aggregate(missing, _count_by_last_name(linkage), "last_name"),
        event_teams,
        "club",
    )
    reason = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("is_linked"), "no_game")
        .when(F.col("namesake_players") == 0, "not_in_events")
        .when(F.col("free_players") == 0, "taken")
        .otherwise("ambiguous")
    )
    defaults = {"namesake_players": 0, "free_players": 0, "club_in_events": False}
    return missing.fillna(defaults).select(
        "id",
        "namesake_players",
        "free_players",
        reason.alias("reason"),
        "club_in_events",
    )


def find_ambiguous_keys(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the name keys with multiple candidate pairs, without materializing the pairs."""
    per_player = with_name_keys(
        events.groupBy("player").agg(F.count("*").alias("event_rows"))
    )
    return (
        _union_by_name(per_player, roster.select("id", "name", "last_name"))
        .unpivot(["event_rows", "id"], ["name", "last_name"], "key_type", "key_value")
        .dropna(subset=["key_value"])
        .groupBy("key_type", "key_value")
        .agg(
            F.count("event_rows").alias("players"),
            F.count("id").alias("ids"),
            (F.count("event_rows") * F.count("id")).alias("pairs"),
            F.sum("event_rows").alias("event_rows"),
        )
        .filter(F.col("pairs") > 1)
    )


def team_name_gaps(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the normalized team names found in only one source, which can never support a link."""
    team_names = _union_by_name(
        events.select(
            F.col("event_team").alias("team"), F.lit(True).alias("in_events")
        ),
        roster.select(F.col("club").alias("team"), F.lit(False).alias("in_events")),
    )
    found_in = F.when(F.bool_and("in_events"), "events").when(
        ~F.bool_or("in_events"), "roster"
    )
    counts = team_names.groupBy("team").agg(
        found_in.alias("found_in"), F.count("*").alias("row_count")
    )
    return counts.dropna()


def suggest_team_aliases(linkage: Linkage) -> DataFrame:
    """For each event team not in the roster, suggest the most common club of its linked players."""
    player_teams = linkage.players.select("player", F.col("event_team").alias("team"))
    roster_clubs = linkage.ids.select(F.col("club").alias("team")).distinct()
    votes = (
        join_aggregate(player_teams, roster_clubs, "team", "left_anti")
        .join(linkage.unscoped_links, "player")
        .dropna(subset=["team", "club"])
        .groupBy("team", "club")
        .agg(F.count("*").alias("votes"))
    )
    return votes.groupBy("team").agg(
        F.min_by("club", F.struct(-F.col("votes"), "club")).alias("club"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )


def _count_by_last_name(linkage: Linkage) -> DataFrame:
    """Count the total and unlinked players and ids for each last name."""

    def tag_last_names(df: DataFrame, tag: str) -> DataFrame:
        return df.select("last_name", F.lit(True).alias(tag))

    def select_distinct_players(players: DataFrame) -> DataFrame:
        return players.select("player", "last_name").distinct()

    dfs_by_tag = {
        "namesake_players": select_distinct_players(linkage.players),
        "free_players": select_distinct_players(linkage.unlinked_players),
        "namesake_ids": linkage.ids,
        "free_ids": linkage.unlinked_ids,
    }
    tagged = _union_by_name(
        *[tag_last_names(df, tag) for tag, df in dfs_by_tag.items()]
    )
    return tagged.groupBy("last_name").agg(
        *[F.count(tag).alias(tag) for tag in dfs_by_tag]
    )


def _union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
