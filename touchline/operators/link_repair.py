"""Refine the standard links using learned team aliases and manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import join_aggregate
from touchline.operators.link_quality import get_latest_verdicts, suggest_team_aliases
from touchline.operators.matching import Linkage, link
from touchline.sources.scratch import stage


def relink_with_learned_aliases(linkage: Linkage, min_votes: int = 2) -> Linkage:
    """Relink after mapping unknown event teams to the clubs inferred from their linked players.

    An alias is accepted if it has at least ``min_votes`` and more than half of the team's votes.
    The team can then disambiguate players with the same name, without manual alias list updates.
    """
    votes = F.col("votes")
    aliases = (
        suggest_team_aliases(linkage)
        .filter((votes >= min_votes) & (2 * votes > F.col("total_votes")))
        .select(F.col("team").alias("event_team"), "club")
    )
    remapped_players = join_aggregate(
        linkage.players, aliases, "event_team"
    ).withColumn("event_team", F.coalesce("club", "event_team"))
    return link(remapped_players, linkage.ids, linkage.cascade)


def apply_manual_verdicts(linkage: Linkage, reviews: DataFrame) -> DataFrame:
    """Remove manually rejected links and add the confirmed pairs that no rule matched.

    Each pair's latest verdict is used. ``source`` is "rule" for an unreviewed link, "confirmed" for
    an approved one, and "manual" for an added pair. ``scope`` is the single team a link applies to,
    or null for all teams, so the result can be passed to ``compute_link_totals``. An added pair is
    scoped to the id's club if its player also has other ids, and otherwise applies to all teams.

    A link is removed only if explicitly rejected, since one person can have two spellings.
    Conflicts are flagged instead: ``id_shared`` if the id is linked to another player, and
    ``events_shared`` if another of the player's links has an overlapping scope.
    """
    source = (
        F.when(F.col("verdict").isNull(), "rule")
        .when(F.col("match_round").isNull(), "manual")
        .otherwise("confirmed")
    )
    links = stage(
        linkage.scoped_links.drop("club")
        .join(get_latest_verdicts(reviews), ["player", "id"], "full")
        .filter(~F.col("verdict").eqNullSafe(0))
        .join(linkage.ids.select("id", "club"), "id", "left")
        .withColumn("source", source)
    )
    for entity_col in ("player", "id"):
        link_counts = links.groupBy(entity_col).agg(
            F.count("*").alias(f"of_{entity_col}")
        )
        links = join_aggregate(links, link_counts, entity_col)
    needs_club_scope = (F.col("source") == "manual") & (F.col("of_player") > 1)
    scope = F.when(needs_club_scope, F.col("club")).otherwise(F.col("scope"))
    links = stage(
        links.withColumn("scope", scope).withColumn(
            "reach", F.struct("player", "scope")
        )
    )

    per_scope = links.groupBy("reach").agg(F.count("*").alias("of_scope"))
    unscoped_flags = links.groupBy("player").agg(
        F.bool_or(F.isnull("scope")).alias("any_unscoped")
    )
    has_overlap = (F.col("of_scope") > 1) | (
        F.col("any_unscoped") & (F.col("of_player") > 1)
    )
    return join_aggregate(
        join_aggregate(links, per_scope, "reach"), unscoped_flags, "player"
    ).select(
        *("player", "id", "club", "scope", "match_round", "source"),
        (F.col("of_id") > 1).alias("id_shared"),
        has_overlap.alias("events_shared"),
    )
