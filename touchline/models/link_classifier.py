"""Classify whether an event name and a roster id match, using manual reviews as labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import initial_key, last_name_key, normalize_name
from touchline.functions.text import words
from touchline.models.features import split_by_id, with_probability
from touchline.operators.hot_keys import join_aggregate
from touchline.operators.matching import Linkage
from touchline.sources.scratch import stage


def score_reviews(reviews: DataFrame, linkage: Linkage) -> DataFrame:
    """Return the ``split`` and ``match_probability`` of every row of ``reviews``, labelled or not.

    The features cover name similarity, whether the player appeared for the id's club, name
    frequency, and the links produced by the exact match rules.
    """
    pairs = reviews.join(
        linkage.ids.select("id", "name", "last_name", "club"), "id", "left"
    )
    count_features = {
        "at_club": (
            linkage.players.withColumnRenamed("event_team", "club"),
            ["player", "club"],
        ),
        "teams": (linkage.players, ["player"]),
        "namesakes": (linkage.ids, ["name"]),
        "last_name_bearers": (linkage.ids, ["last_name"]),
        "linked": (linkage.links, ["player", "id"]),
        "player_links": (linkage.links, ["player"]),
        "id_links": (linkage.links, ["id"]),
    }
    for feature, (df, join_keys) in count_features.items():
        pairs = join_aggregate(
            pairs,
            df.groupBy(join_keys).agg(F.log1p(F.count("*")).alias(feature)),
            join_keys,
        )

    name_features = _build_name_features(F.col("spelling"), F.trim("name"))
    label = F.when(F.col("is_match").isin(0, 1), F.col("is_match"))
    pairs = pairs.withColumn(
        "spelling", F.trim(normalize_name(F.col("player")))
    ).withColumns({**name_features, "split": split_by_id(label)})
    scored = with_probability(
        stage(pairs), [*count_features, *name_features], "is_match", "match_probability"
    )
    return scored.select("review_id", "player", "id", "split", "match_probability")


def _build_name_features(player: Column, name: Column) -> dict[str, Column]:
    def edit_similarity(left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right))
        return 1 - F.try_divide(F.levenshtein(left, right), max_length)

    return {
        "same_name": player == name,
        "same_initial_key": initial_key(player) == name,
        "same_first_letter": player.substr(1, 1) == name.substr(1, 1),
        "same_last_name": last_name_key(player) == last_name_key(name),
        "name_likeness": F.greatest(
            edit_similarity(player, name), edit_similarity(initial_key(player), name)
        ),
        "last_name_likeness": edit_similarity(
            last_name_key(player), last_name_key(name)
        ),
        "all_words_found": F.size(F.array_except(words(name), words(player))) == 0,
    }
