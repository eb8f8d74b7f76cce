"""Suggest roster ids for unlinked players using fuzzy name matching.

Both searches find every qualifying pair with equi-joins, avoiding a cross join of all names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import normalize_name
from touchline.functions.text import words
from touchline.operators.hot_keys import (
    join_aggregate,
    top_n_per_group,
    repartition_evenly,
)
from touchline.operators.matching import Linkage
from touchline.sources.scratch import truncate_lineage

# Names longer than this have too many deletion variants to enumerate.
LONG_NAME_LENGTH = 40


def find_misspelling_candidates(
    linkage: Linkage, max_edits: int = 2, places: int = 3
) -> DataFrame:
    """Return each unlinked player's closest unlinked ids within edit distance ``max_edits``.

    Both the player's full name and its initial key are compared. Ties go to the smaller id.
    """
    spellings = linkage.unlinked_players.select(
        "player", F.explode(F.array("player", "name")).alias("text")
    )
    spellings = truncate_lineage(spellings.distinct())
    roster_names = linkage.unlinked_ids.select("id", "name").dropna()
    candidate_names = truncate_lineage(
        top_n_per_group(roster_names, ["name"], ["id"], places).drop("place")
    )

    matches = match_by_edit_distance(
        spellings.select("text").distinct(), candidate_names, max_edits, places
    )
    min_distances = (
        spellings.join(matches, "text")
        .groupBy("player", "id")
        .agg(F.min("distance").alias("distance"))
    )
    top_candidates = top_n_per_group(
        min_distances, ["player"], ["distance", "id"], places
    )
    return top_candidates.select("player", "place", "id", "distance")


def match_by_edit_distance(
    texts: DataFrame,
    names: DataFrame,
    max_edits: int,
    places: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Pair each ``text`` with a ``name`` and its ``id`` at an edit ``distance`` up to ``max_edits``.

    ``within`` lists blocking columns that must be equal on both sides. The result includes at
    least the top ``places`` pairs for each text, ordered by distance and id.
    """
    return (
        _join_on_deletion_variants(texts, names, max_edits, places, within)
        .unionByName(_join_on_segments(texts, names, max_edits, within))
        .distinct()
        .withColumn("distance", F.levenshtein("text", "name", max_edits))
        .filter(F.col("distance") >= 0)
    )


def find_reordering_candidates(linkage: Linkage) -> DataFrame:
    """Find unlinked ids whose name's words all occur, in any order, in an unlinked player's name.

    Roster names must have at least two words. The two rarest form the blocking key, so a common
    surname alone never produces a candidate pair.
    """
    players = truncate_lineage(
        linkage.unlinked_players.select("player")
        .distinct()
        .withColumn("player_words", words(normalize_name(F.col("player"))))
    )
    ids = linkage.unlinked_ids.select("id", words(F.col("name")).alias("id_words"))

    player_words = players.withColumn("word", F.explode("player_words"))
    word_sets = ids.filter(F.size("id_words") >= 2).select("id_words").distinct()
    words_by_frequency = F.sort_array(
        F.collect_list(F.struct(F.zeroifnull("count"), "word"))
    )["word"]
    blocking_keys = truncate_lineage(
        join_aggregate(
            word_sets.withColumn("word", F.explode("id_words")),
            player_words.groupBy("word").count(),
            "word",
        )
        .groupBy("id_words")
        .agg(
            words_by_frequency[0].alias("word"),
            words_by_frequency[1].alias("second_word"),
        )
    )
    return (
        join_aggregate(
            player_words, blocking_keys.select("word").distinct(), "word", "left_semi"
        )
        .withColumn("second_word", F.explode("player_words"))
        .join(blocking_keys, ["word", "second_word"])
        .filter(F.size(F.array_except("id_words", "player_words")) == 0)
        .join(ids, "id_words")
        .select(
            "player",
            "id",
            (F.size("player_words") - F.size("id_words")).alias("extra_words"),
        )
    )


def _join_on_deletion_variants(
    texts: DataFrame,
    names: DataFrame,
    max_edits: int,
    places: int,
    within: Sequence[str],
) -> DataFrame:
    """Pair texts and short names that are equal after up to ``max_edits`` deletions from each.

    Names that produce the same variant through the same deletions are tied for that variant, so
    only their ``places`` smallest ids are kept. This bounds join fan-out without losing results.
    """
    text_variants = _generate_deletion_variants(
        texts.filter(F.length("text") <= LONG_NAME_LENGTH + max_edits),
        "text",
        max_edits,
    )
    name_variants = _generate_deletion_variants(
        names.filter(F.length("name") <= LONG_NAME_LENGTH), "name", max_edits
    )
    name_variants = top_n_per_group(
        name_variants, [*within, "remainder", "deletions"], ["id"], places
    )
    candidates = text_variants.join(name_variants.hint("merge"), [*within, "remainder"])
    return candidates.select(*within, "text", "name", "id")


def _generate_deletion_variants(
    df: DataFrame, column: str, max_edits: int
) -> DataFrame:
    """Return one row per way to delete up to ``max_edits`` characters, encoded in ``deletions``."""
    df = repartition_evenly(df).withColumns(
        {
            "remainder": F.col(column),
            "deletions": F.length(column).cast("long"),
            "at": F.lit(1),
        }
    )
    for _ in range(max_edits):
        # Delete from left to right; the position past the end means no deletion.
        df = df.withColumn("at", F.explode(F.sequence("at", F.length("remainder") + 1)))
        df = df.withColumns(
            {
                "remainder": F.overlay("remainder", F.lit(""), "at", 1),
                "deletions": F.col("deletions") * (LONG_NAME_LENGTH + 2) + F.col("at"),
            }
        )
    return df


def _join_on_segments(
    texts: DataFrame, names: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    """Pair texts and long names that share a whole segment at nearly the same offset.

    Each name is split into ``max_edits + 1`` segments, so at least one segment is unchanged.
    """
    num_segments = max_edits + 1
    segment_indexes = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    def hash_segment(column: str, shift: Column) -> Column:
        width = F.floor(F.col("name_length") / num_segments).cast("int")
        return F.xxhash64(F.substr(column, F.col("part") * width + 1 + shift, width))

    name_segments = (
        names.withColumn("name_length", F.length("name"))
        .filter(F.col("name_length") > LONG_NAME_LENGTH)
        .withColumn("part", segment_indexes)
        .withColumn("segment", hash_segment("name", F.lit(0)))
    )
    text_segments = (
        texts.filter(F.length("text") > LONG_NAME_LENGTH - max_edits)
        .withColumn("growth", offsets)
        .withColumn("name_length", F.length("text") + F.col("growth"))
        .withColumn("part", segment_indexes)
        .withColumn("shift", offsets)
        .withColumn("segment", hash_segment("text", F.col("shift")))
    )
    candidates = text_segments.join(
        name_segments.hint("merge"), [*within, "name_length", "part", "segment"]
    )
    return candidates.select(*within, "text", "name", "id")
