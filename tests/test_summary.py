"""Tests for player summary aggregates and the sort order and limits of derived reports."""

from datetime import date

import pytest

from tests.support import assert_matches_sql, rows_of
from tests.worlds import make_events_df, make_games_df, make_roster_df
from touchline.operators import analyses, audits, hot_keys
from touchline.operators.attribution import expand_by_link, attribute_events
from touchline.operators.matching import link
from touchline.operators.quality import with_status
from touchline.operators.summary import summarize
from touchline.plans import profiles, reports, scoring, scoring_sql, validation_sql
from touchline.plans.dataset import Dataset
from touchline.sources.tables import create_literal_df

MAY, JUNE = date(2022, 5, 1), date(2022, 6, 1)


@pytest.fixture(scope="module")
def roster(spark):
    return make_roster_df(
        spark,
        (1, "Twice Listed", "Barca"),
        (2, "Both Sides", "Barca"),
        (3, "No Game", "Barca"),
        (4, "O. Club", "Barca"),
        (5, "Unknown Flag", None),
    )


@pytest.fixture(scope="module")
def summary(spark, roster):
    events = make_events_df(
        spark,
        ("twice listed", "Barca", "double", 1),
        ("both sides", "Barca", "may", 1),
        ("both sides", "Nordby", "may", 1),
        ("both sides", None, "may", 0),
        ("no game", "Barca", "lost", 1),
        ("one club", "Barca", "may", 1),
        ("one club", "Nordby", "double", 1),
        ("unknown flag", None, "undated", None),
        ("stranger", "Barca", "may", 1),
        (None, "Barca", "double", 1),
    )
    games = make_games_df(
        spark, ("may", MAY), ("double", JUNE), ("double", JUNE), ("undated", None)
    )
    return summarize(events, games, roster)


def test_totals(summary):
    assert len(summary.rows.columns) == 46
    assert rows_of(summary.rows, "player", "sum_goals", "num_of_games", "max_date") == [
        ("both sides", 2, 1, MAY),
        ("one club", 1, 1, MAY),
        ("twice listed", 2, 1, JUNE),
        ("unknown flag", None, 1, None),
    ]


def test_linked_player_without_known_game_is_unmatched_only_in_roster(summary, roster):
    assert (3,) in rows_of(summary.linkage.links, "id")
    assert rows_of(audits.unmatched_roster(roster, summary.rows), "id") == [(3,)]
    unmatched_df = audits.unmatched_players(summary.team_totals, summary.rows)
    assert [tuple(row) for row in unmatched_df.collect()] == [
        (None, 2, JUNE),
        ("stranger", 1, MAY),
    ]


def test_scorer_count_excludes_null_players(summary):
    unmatched_df = audits.unmatched_players(summary.team_totals, summary.rows)
    assert rows_of(audits.scorer_count(unmatched_df)) == [(1,)]


@pytest.fixture
def narrow_lanes(monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 1)
    monkeypatch.setattr(hot_keys, "_ROWS_PER_LANE", 1)


def test_salted_join_matches_each_event_once_per_link(spark, narrow_lanes):
    roster = make_roster_df(
        spark, *[(n, "Rafo", "Barca") for n in range(20)], (20, "Neyo", None)
    )
    barca_events = [("rafo", "Barca", game) for game in "abc"]
    events = make_events_df(spark, *barca_events, ("rafo", "Nordby"), ("neyo", None))
    expanded_df = expand_by_link(events, link(events, roster))
    expected = [
        ("neyo", 20, None),
        *[("rafo", n, game) for n in range(20) for game in "abc"],
    ]
    assert rows_of(expanded_df, "player", "id", "id_odsp") == expected


@pytest.mark.usefixtures("shared_linkage")
def test_salting_hot_keys_does_not_change_results(spark, awkward_dir, narrow_lanes):
    data = Dataset(spark, awkward_dir)
    attributed_df = attribute_events(data.events, data.games, data.linkage)
    assert_matches_sql(attributed_df, scoring_sql.ATTRIBUTED_EVENTS, awkward_dir)

    validated_df = with_status(data.table("match_events"), data.games)
    statuses_df = validated_df.select("id_event", "received_at", "status")
    assert_matches_sql(statuses_df, validation_sql.EVENT_STATUSES, awkward_dir)
    assert_matches_sql(validated_df.drop("status"), "FROM match_events", awkward_dir)


def test_medians_interpolate_and_heights_sort_lexicographically(spark):
    rows = [
        ("5'2", 10),
        ("5'2", 11),
        ("5'2", 14),
        ("5'10", 12),
        (None, 20),
        ("6'0", None),
    ]
    medians_df = analyses.median_goals_by_height(
        create_literal_df(spark, rows, "height string, sum_goals bigint")
    )
    assert [tuple(row) for row in medians_df.collect()] == [
        (None, 20),
        ("5'10", 12),
        ("5'2", 12.5),
    ]


def test_top_positions_breaks_ties_by_position(spark):
    rows = [("ST", 12), ("CB", 12), (None, 12), ("LW", 30)]
    top_df = analyses.top_positions(
        create_literal_df(spark, rows, "position string, sum_goals bigint"), 3
    )
    assert [row.position for row in top_df.collect()] == ["LW", None, "CB"]


@pytest.mark.usefixtures("shared_linkage")
@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (reports.goals_per_game, ["goals_per_game"], True),
        (reports.club_goals_per_game, ["goals_per_game"], True),
        (scoring.goals_per_ninety, ["goals_per_ninety"], True),
        (reports.duplicate_ids, ["c"], True),
        (reports.duplicate_players, ["c"], True),
        (reports.inspect_players, ["player", "id"], False),
        (reports.unmatched_players, ["max_date", "sum_goals"], True),
        (profiles.games_by_arrival, ["received_at"], True),
        (profiles.squad_lists, ["club", "last_name", "id"], False),
    ],
)
def test_reports_are_sorted(spark, sample_dir, job, columns, descending):
    rows = job(spark, sample_dir).collect()
    sort_keys = [
        [(row[name] is not None, row[name]) for name in columns] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)
