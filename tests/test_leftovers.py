"""Test candidate searches over unlinked players and ids against brute-force implementations."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_matches_sql, rows_of, run_sql
from tests.worlds import make_events_df, make_roster_df
from touchline.operators import assignment, elimination
from touchline.operators.assignment import largest_pairing
from touchline.operators.candidate_graph import find_candidate_clusters
from touchline.operators.components import connected_components
from touchline.operators.elimination import link_by_elimination
from touchline.operators.group_solver import MAX_LOCAL_ROWS
from touchline.operators.matching import Linkage, select_player_keys, select_roster_keys
from touchline.operators.near_names import (
    LONG_NAME_LENGTH,
    find_misspelling_candidates,
    find_reordering_candidates,
)
from touchline.plans import leftovers, leftovers_sql
from touchline.plans.dataset import Dataset
from touchline.sources.tables import create_literal_df

parametrize_solvers = pytest.mark.parametrize("max_local_rows", [MAX_LOCAL_ROWS, 4])


def unlinked(spark, players, roster_rows) -> Linkage:
    """Build a linkage with no links from ``(player, team)`` and ``(name, club)`` tuples."""
    roster = make_roster_df(
        spark, *[(roster_id, *row) for roster_id, row in enumerate(roster_rows)]
    )
    empty_links_df = create_literal_df(
        spark, [], "player string, id bigint, club string, match_round int"
    )
    return Linkage(
        select_player_keys(make_events_df(spark, *players)),
        select_roster_keys(roster),
        empty_links_df,
    )


def namesakes(seed):
    """Generate player and roster rows that share surnames.

    One surname forms a chain of transfers; the others form random candidate graphs.
    """
    rng = random.Random(seed)
    players = [
        (f"p{n} chain", f"club {club}") for n in range(6) for club in {n, max(n - 1, 0)}
    ]
    roster_rows = [("x. chain", f"club {club}") for club in range(6)]
    for surname in "abcdefgh":
        for _ in range(10):
            players.append(
                (f"{rng.choice('pqrstu')}o {surname}", f"club {rng.randrange(7)}")
            )
        for _ in range(6):
            roster_rows.append(
                (f"{rng.choice('pxyz')}. {surname}", f"club {rng.randrange(7)}")
            )
    return [*players, ("po a", None), (None, "club 1")], [
        *roster_rows,
        ("p. a", None),
        (None, "club 1"),
    ]


def test_finds_misspellings_of_short_and_long_names(spark):
    rng = random.Random(5)

    def add_typos(text):
        # Apply up to three synthetic typos.
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", "a", "ß", "𝔞", " "])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        return text

    lengths = [
        0,
        1,
        2,
        3,
        5,
        9,
        9,
        *range(LONG_NAME_LENGTH - 3, LONG_NAME_LENGTH + 4),
        90,
    ]
    base_names = ["".join(rng.choices("abß𝔞 ", k=length)) for length in lengths]
    players, roster_rows = (
        [(add_typos(name), None) for name in base_names for _ in range(6)] for _ in "ab"
    )
    linkage = unlinked(
        spark, players, [*roster_rows, *[(base_names[5], None)] * 5, (None, None)]
    )

    expected = []
    roster_keys = linkage.ids.dropna(subset=["name"]).collect()
    for player in linkage.players.collect():
        spellings = {player.player, player.name}
        distances = sorted(
            (
                min(brute_force.edit_distance(text, row.name) for text in spellings),
                row.id,
            )
            for row in roster_keys
        )
        expected += [
            (player.player, rank, roster_id, distance)
            for rank, (distance, roster_id) in enumerate(distances[:3], 1)
            if distance <= 2
        ]
    assert len(expected) > 100
    assert rows_of(find_misspelling_candidates(linkage)) == sorted(expected)


def test_finds_reordered_names(spark):
    rng = random.Random(6)
    players, roster_rows = (
        [
            (" ".join(rng.choices(["", *"abcdefg"], k=rng.randrange(6))), None)
            for _ in range(60)
        ]
        for _ in "ab"
    )
    expected = {
        (player, roster_id, len(set(player.split()) - set(name.split())))
        for (player, _), (roster_id, (name, _)) in product(
            players, enumerate(roster_rows)
        )
        if len(set(name.split())) >= 2 and set(name.split()) <= set(player.split())
    }
    linkage = unlinked(
        spark, players, [*roster_rows, (None, None), ("a unheard", None)]
    )
    assert rows_of(find_reordering_candidates(linkage)) == sorted(expected)


@parametrize_solvers
def test_elimination_matches_brute_force(spark, max_local_rows):
    linkage = unlinked(spark, *namesakes(seed=1))
    candidates = {
        (player.player, row.id)
        for player, row in product(
            linkage.players.collect(), linkage.ids.dropna().collect()
        )
        if (player.last_name, player.event_team) == (row.last_name, row.club)
    }
    expected = brute_force.elimination(candidates)
    assert ("p5 chain", 5, 6) in expected
    assert rows_of(link_by_elimination(linkage, max_local_rows)) == sorted(expected)


def assert_maximum_matching(pairs, candidates):
    assert set(pairs) <= candidates
    assert [len(set(side)) for side in zip(*pairs)] == [len(pairs), len(pairs)]
    assert len(pairs) == brute_force.max_matching_size(candidates) > 0


@parametrize_solvers
def test_largest_pairing_returns_maximum_matching(spark, max_local_rows):
    linkage = unlinked(spark, *namesakes(seed=2))
    candidates = {
        (player.player, row.id)
        for player, row in product(linkage.players.collect(), linkage.ids.collect())
        if row.name in (player.player, player.name)
        or (
            row.club
            and (player.last_name, player.event_team) == (row.last_name, row.club)
        )
    }
    assert_maximum_matching(
        rows_of(largest_pairing(linkage, max_local_rows)), candidates
    )


@parametrize_solvers
def test_large_surname_group_is_matched_without_materializing_all_pairs(
    spark, max_local_rows
):
    players = [(f"a{i} smith", "Barca") for i in range(20_000)]
    linkage = unlinked(spark, players, [("B. Smith", "Barca")] * 15_000)
    pairs_df = largest_pairing(linkage, max_local_rows)
    counts_df = pairs_df.agg(
        F.count("*"), F.count_distinct("player"), F.count_distinct("id")
    )
    assert rows_of(counts_df) == [(15_000,) * 3]


def test_large_surname_group_with_small_components_skips_distributed_solver(
    spark, monkeypatch
):
    monkeypatch.setattr(assignment, "_pair_on_cluster", None)
    monkeypatch.setattr(elimination, "_eliminate_on_cluster", None)
    players = [(f"a{i} smith", f"club {i}") for i in range(300)]
    linkage = unlinked(
        spark, players, [(f"B{n} Smith", f"club {n}") for n in range(300)]
    )
    expected = sorted(
        (player, roster_id) for roster_id, (player, _) in enumerate(players)
    )
    for solve in (largest_pairing, link_by_elimination):
        assert rows_of(solve(linkage, max_local_rows=10), "player", "id") == expected


@pytest.mark.usefixtures("shared_linkage")
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_maximum_matching_on_full_datasets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, candidates = run_sql(leftovers_sql.LEFTOVER_CANDIDATES, data_dir)
    pairs = rows_of(leftovers.largest_one_to_one_links(spark, data_dir))
    assert_maximum_matching(pairs, set(candidates))


@parametrize_solvers
def test_candidate_clusters_match_sql(spark, awkward_dir, max_local_rows):
    data = Dataset(spark, awkward_dir)
    clusters_df = find_candidate_clusters(
        select_player_keys(data.events), data.roster, max_local_rows
    )
    assert (
        assert_matches_sql(clusters_df, leftovers_sql.CANDIDATE_CLUSTERS, awkward_dir)
        > 0
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(-150, 150)]
    edges += [(1000, node) for node in range(1001, 1100)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    labels_df = connected_components(
        create_literal_df(spark, [*edges, (5, 5)], "a bigint, b bigint")
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, brute_force.components(edges))
    )
