"""Test that false-positive candidate pairs are pruned before the shuffle, using synthetic names."""

import random
from string import ascii_lowercase

from tests.support import rows_of, measure_shuffle_bytes
from tests.worlds import make_events_df, make_roster_df
from touchline.operators.similar_names import find_similar_names


def test_pairs_below_similarity_threshold_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, name_count = random.Random(3), 3000
    players, roster_names = (
        [
            f"{''.join(rng.choices(ascii_lowercase, k=9))} commonest"
            for _ in range(name_count)
        ]
        for _ in range(2)
    )
    events = make_events_df(
        spark, *[(player, "A") for player in [*players, "abcdefgh"]]
    )
    roster = make_roster_df(spark, *enumerate([*roster_names, "abcdefghij"]))
    similar_pairs, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows_of(find_similar_names(events, roster, crowded_bucket=name_count)),
    )
    assert ("abcdefgh", "abcdefghij", 0.75) in similar_pairs
    assert shuffle_bytes < 2500 * len(players + roster_names)
