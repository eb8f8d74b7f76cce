"""Test the matching cascade against hand-computed links and a brute-force implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import sort_rows, rows_of
from tests.worlds import make_events_df, make_roster_df
from touchline.operators.link_repair import relink_with_learned_aliases
from touchline.operators.match_rules import STANDARD_CASCADE, STRICT_CASCADE, MatchRound
from touchline.operators.matching import MAX_FAMILY_ROWS, link, link_normalized_players
from touchline.plans.dataset import Dataset

# Roster name, roster club, event name and event teams. A row's index is its roster id.
PLAYERS = [
    ("Carlo Rondel", "Juventia", "carlo rondel", ["Real Norte"]),
    ("Neyo Jr", "Paris Sud", "neyo", ["Paris Sud"]),
    ("Søren Łukáš-Bo", "Nordby", "soren lukasbo", ["Nordby"]),
    ("L. Messo", "FC Barca", "lino messo", ["Barca", "FC Barca"]),
    ("H. Kano", "Tottenham Hotspur", "harry kano", ["Tottenham"]),
    ("T. Müllen", "FC Bayern München", "tomas mullen", ["Bayern Munich"]),
    ("P. Pogo", "Weston United", "paul pogo", ["Weston Utd", "Juventia"]),
    ("Rafo", "Nordby", "rafo", ["Nordby"]),
    ("Rafo", "Weston Utd", "rafo", ["Weston United"]),
    ("G. Sigurðs", "Evertown", "gylfi sigurds", ["Swanport"]),
    ("K. De Brun", None, "kevin de brun", ["Nordby", None]),
    ("Alex Sanch", "Weston United", "alexis sanch", ["Barca"]),
    ("Isko", "Real Norte", "fran isko", ["Real Norte"]),
    ("J. Silvo", "Evertown", "joao silvo", ["Evertown"]),
    ("J. Silvo", "Swanport", "jorge silvo", ["Barca"]),
    ("M. Diaz", "Nordby", "mario diaz", ["Barca"]),
    ("Z. Absent", "Nordby", "manuel diaz", ["Juventia"]),
    ("Dani Costo", "Barca", "dani costo", ["Barca"]),
    ("D. Costo", "Barca", "diego costo", ["Barca"]),
    ("A. Twin", "Swanport", "adam twin", ["Swanport"]),
    ("A. Twin", "Swanport", None, ["Swanport"]),
    ("A. Ox-Chamber", "Evertown", "alex ox-chamber", ["Evertown"]),
    ("B. Stranger", "Paris Sud", "yuri stranger", ["Nordby"]),
    ("R. Lopo", "Barca", "raul lopo", ["Evertown"]),
    ("R. Lopo", "Nordby", "old retiree", ["Nordby"]),
    (None, "Nordby", None, [None]),
]
EXPECTED = {
    1: [("carlo rondel", 0), ("neyo", 1), ("soren lukasbo", 2), ("dani costo", 17)],
    2: [
        ("lino messo", 3),
        ("harry kano", 4),
        ("tomas mullen", 5),
        ("paul pogo", 6),
        ("rafo", 7),
        ("rafo", 8),
        ("joao silvo", 13),
        ("diego costo", 18),
        ("dani costo", 18),
        ("adam twin", 19),
        ("adam twin", 20),
    ],
    3: [("gylfi sigurds", 9), ("kevin de brun", 10), ("jorge silvo", 14)],
    4: [("alexis sanch", 11), ("fran isko", 12), ("yuri stranger", 22)],
}

names = st.sampled_from(
    ["al x", "ada x", "bo x", "a. x", "b. x", "x", "al y", "a. y", "al ", "", None]
)
teams = st.sampled_from(["Nordby", "Barca", "Weston", None])
player_lists = st.lists(st.tuples(names, teams), min_size=3, max_size=9)


def assert_same_as_all_pairs(events, roster, cascade, max_family_rows=MAX_FAMILY_ROWS):
    columns = sorted({"player"}.union(*(match_round.on for match_round in cascade)))
    expected = brute_force.cascade(
        events.select(columns).distinct().collect(), roster.collect(), cascade
    )
    assert rows_of(link(events, roster, cascade, max_family_rows).links) == sort_rows(
        expected
    )
    return expected


@pytest.mark.parametrize("max_family_rows", [MAX_FAMILY_ROWS, 3, 0])
def test_cascade_returns_expected_links(spark, max_family_rows):
    roster = make_roster_df(
        spark, *[(roster_id, *row[:2]) for roster_id, row in enumerate(PLAYERS)]
    )
    events = make_events_df(
        spark,
        *[
            (player, team)
            for _, _, player, event_teams in PLAYERS
            for team in event_teams
        ]
    )
    duplicated_events = events.union(events).repartition(5)
    links = link(duplicated_events, roster, max_family_rows=max_family_rows).links
    expected = [
        (*pair, match_round)
        for match_round, pairs in EXPECTED.items()
        for pair in pairs
    ]
    assert rows_of(links, "player", "id", "match_round") == sort_rows(expected)


@pytest.mark.parametrize(
    "cascade", [STANDARD_CASCADE, STRICT_CASCADE], ids=["standard", "strict"]
)
@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(players=player_lists, listed=player_lists)
def test_cascade_matches_brute_force_on_ambiguous_names(
    spark, cascade, players, listed
):
    roster = make_roster_df(
        spark, *[(roster_id, *row) for roster_id, row in enumerate(listed)]
    )
    assert_same_as_all_pairs(make_events_df(spark, *players), roster, cascade)


@pytest.mark.parametrize("max_family_rows", [MAX_FAMILY_ROWS, 0])
@pytest.mark.parametrize(
    "cascade",
    [STANDARD_CASCADE, STRICT_CASCADE, STANDARD_CASCADE[::-1]],
    ids=["standard", "strict", "reversed"],
)
def test_cascade_matches_brute_force_on_edge_cases(
    spark, awkward_dir, cascade, max_family_rows
):
    data = Dataset(spark, awkward_dir)
    assert assert_same_as_all_pairs(data.events, data.roster, cascade, max_family_rows)


def test_rule_without_name_key_links_across_name_families(spark):
    events = make_events_df(
        spark, ("pele", "Barca"), ("al x", "Nordby"), ("bo y", "Nordby")
    )
    roster = make_roster_df(spark, (1, "Edson Arantes", "Barca"), (2, "Cy Z", "Nordby"))
    shirt_rule = MatchRound({"event_team": "club", "shirt": "number"})
    shirt_number = F.lit(10)
    linkage = link(
        events.withColumn("shirt", shirt_number),
        roster.withColumn("number", shirt_number),
        [shirt_rule],
    )
    assert rows_of(linkage.links) == [("pele", 1, "Barca", 1)]


def test_extra_join_key_does_not_duplicate_links_by_team(spark):
    shirt_numbers = F.explode(F.lit([7, 10]))
    events = make_events_df(spark, ("pele", "Barca")).withColumn("shirt", shirt_numbers)
    roster = make_roster_df(spark, (1, "Pele", None)).withColumn("number", F.lit(10))
    linkage = link(events, roster, [MatchRound({"player": "name", "shirt": "number"})])
    assert rows_of(linkage.links_by_team, "event_team", "id") == [("Barca", 1)]


def test_invalid_match_rules_are_rejected():
    with pytest.raises(ValueError, match="at least one pair"):
        MatchRound({})
    with pytest.raises(ValueError, match="event_team with club"):
        MatchRound({"name": "name"}, per_club=True)
    with pytest.raises(ValueError, match="rename"):
        MatchRound({"shirt": "key"})
    with pytest.raises(ValueError, match="only the roster"):
        MatchRound({"id": "id"})


def test_normalizing_both_sides_merges_spelling_variants(spark):
    events = make_events_df(
        spark, ("Éli Ox-Bow", "Barca"), ("eli oxbow", "Nordby"), ("eli oxbow", None)
    )
    links = link_normalized_players(
        events, make_roster_df(spark, (1, "Eli Ox-Bow", "Barca"))
    )
    assert rows_of(links) == [("eli oxbow", 1, "Barca", 1, 2)]


def test_learned_team_alias_disambiguates_identical_names(spark):
    events = make_events_df(
        spark, ("al x", "Sp. Norte"), ("bo y", "Sp. Norte"), ("rafo", "Sp. Norte")
    )
    roster = make_roster_df(
        spark,
        (1, "Al X", "Norte"),
        (2, "Bo Y", "Norte"),
        (3, "Rafo", "Norte"),
        (4, "Rafo", "Barca"),
    )
    before = link(events, roster)
    after = relink_with_learned_aliases(before)
    assert rows_of(after.links.subtract(before.links)) == [("rafo", 3, "Norte", 2)]
