"""Test that approximate results stay within their documented error bounds."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import rows_of, table
from tests.worlds import make_events_df, make_roster_df
from touchline.operators import sketches
from touchline.operators.similar_names import MAX_BUCKET_SIZE, find_similar_names
from touchline.operators.similar_players import similar_players
from touchline.sources.schemas import RATING_COLUMNS, ROSTER_SCHEMA
from touchline.sources.tables import create_literal_df


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["6'5", None]),
            rng.choice(["ST", "6'5"]),
            int(rng.expovariate(0.001)),
        )
        for _ in range(30_000)
    ] + [("5'2", None, 11), ("5'2", None, None)]
    summary_df = create_literal_df(
        spark, rows, "height string, position string, sum_goals bigint"
    )
    groups = sketches.estimate_goal_quantiles(summary_df).collect()
    assert len(groups) == 6
    for group in groups:
        column_index = ["height", "position"].index(group.dimension)
        totals = np.array(
            [
                row[2]
                for row in rows
                if row[column_index] == group.group_value and row[2]
            ]
        )
        totals = totals[totals > 10]
        assert group.players == len(totals)
        for name, quantile in sketches.QUANTILES.items():
            assert group[name] in totals
            assert (totals < group[name]).mean() - 0.01 <= quantile
            assert quantile <= (totals <= group[name]).mean() + 0.01


def test_game_sketches_merge_across_years_and_ignore_duplicates(spark):
    events_df = spark.range(200_000).selectExpr(
        "CASE WHEN id < 6 THEN 'rare' WHEN id < 9 THEN NULL ELSE 'hot' END AS player",
        "CASE WHEN id < 3 THEN '' WHEN id < 5 THEN NULL ELSE string(id % 70000) END AS id_odsp",
        "make_timestamp_ntz(2020 + int(id % 3), 1, 1, 0, 0, 0) AS received_at",
    )

    def collect_estimates(df):
        return rows_of(
            sketches.estimate_games_per_player(sketches.yearly_game_sketches(df))
        )

    hot_row, rare_row = collect_estimates(events_df)
    assert rare_row == ("rare", 4, 2)
    assert hot_row == ("hot", 199_991, pytest.approx(70_000, rel=0.05))
    assert collect_estimates(events_df.union(events_df).repartition(13))[0] == (
        "hot",
        399_982,
        hot_row[2],
    )
    assert (
        sketches.yearly_game_sketches(events_df)
        .agg(F.max(F.length("games")))
        .first()[0]
        < 2**18
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    names_df = spark.range(0, 600_000, 1, 6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id)
                WHEN id % 100 = 0 THEN NULL WHEN id % 100 = 1 THEN ''
                ELSE concat('n', int(sqrt(id % 70001))) END AS name"""
    )
    exact_counts = Counter(names_df.dropna().toArrow()["name"].to_pylist())
    error_bound = exact_counts.total() / 1000
    estimated_counts = dict(sketches.find_frequent_values(names_df, "name").collect())
    assert (
        {"hot", ""}
        < {name for name, count in exact_counts.items() if count >= 2 * error_bound}
        <= set(estimated_counts)
    )
    for name, count in estimated_counts.items():
        assert (
            exact_counts[name] >= error_bound
            and abs(count - exact_counts[name]) <= error_bound
        )


@pytest.mark.parametrize("crowded_bucket", [MAX_BUCKET_SIZE, 2, 0])
def test_similar_names_have_high_recall_and_no_false_positives(spark, crowded_bucket):
    rng = random.Random(2)

    def random_word(min_length, max_length):
        return "".join(rng.choices("abcdefgh𝔞", k=rng.randint(min_length, max_length)))

    surnames = (
        [random_word(6, 14) for _ in range(40)]
        + ["commonest"] * 20
        + [random_word(300, 300)]
    )
    players, roster_names = (
        {f"{random_word(0, 5)} {rng.choice(surnames)}" for _ in range(250)}
        | {"", "ab", "abc", "a" * n}
        for n in (3, 9)
    )
    expected = {
        pair: similarity
        for pair in product(players, roster_names)
        if (similarity := brute_force.trigram_similarity(*pair)) >= 0.6
    }
    events_df = make_events_df(
        spark, *[(player, team) for player in [*players, None] for team in "AB"]
    )
    roster_df = make_roster_df(spark, *enumerate([*roster_names, *roster_names, None]))
    rows = rows_of(
        find_similar_names(events_df, roster_df, crowded_bucket=crowded_bucket)
    )
    actual = {(player, name): similarity for player, name, similarity in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )
    assert len(actual) >= 0.97 * len(expected) > 200


def make_rated_roster(spark, vectors):
    rows = [
        {"id": player_id, **dict(zip(RATING_COLUMNS, vector))}
        for player_id, vector in enumerate(vectors)
    ]
    return table(spark, ROSTER_SCHEMA, [*rows, {"id": -1, "crossing": 50}])


@pytest.mark.parametrize("tile_cells", [4, 1])
def test_similar_players_recall_with_many_duplicate_vectors(
    spark, monkeypatch, tile_cells
):
    monkeypatch.setattr("touchline.operators.similar_players._TILE_CELLS", tile_cells)
    rng = np.random.default_rng(3)
    low_rank_signal = rng.normal(size=(3000, 4)) @ rng.normal(0, 8, (4, 34))
    vectors = low_rank_signal + rng.normal(50, 5, (3000, 34))
    vectors = vectors.round().astype(int)
    vectors[:1000] = vectors[0]
    results = np.array(
        rows_of(
            similar_players(make_rated_roster(spark, vectors.tolist()), cell_rows=32)
        )
    )
    results = results[np.lexsort((results[:, 3], results[:, 0]))].reshape(3000, 5, 4)

    hits = []
    for player_id, rows in enumerate(results):
        distances = np.linalg.norm(vectors - vectors[player_id], axis=1)
        neighbours = rows[:, 1].astype(int)
        assert len({player_id, *neighbours}) == 6 and list(rows[:, 3]) == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert list(zip(rows[:, 2], neighbours)) == sorted(
            zip(distances[neighbours], neighbours)
        )
        hits.append(rows[:, 2] <= np.sort(distances)[5])
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("players", [0, 1, 2, 6])
def test_similar_players_returns_all_pairs_for_small_rosters(spark, players):
    roster_df = make_rated_roster(spark, [[rating] * 34 for rating in range(players)])
    assert similar_players(roster_df).count() == players * (players - 1)
