"""Tests that compare each job's output on a small synthetic season with hand-computed results.

The matching cascade links "al x" to id 1 by exact name, "bo y" to ids 2 and 3 by team (Nordby),
"cy z" to id 4 by initial, and "di w" to id 5 by last name. The last name "v" is ambiguous (two
players and two ids share it), so none of them is linked.
"""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests import worlds
from tests.support import assert_matches_sql, assert_same_rows, rows_of, table
from touchline.operators import analyses, lineups
from touchline.operators.team_strength import compute_team_strength
from touchline.plans import (
    diagnostics,
    linking,
    scoring,
    spellings,
    updates,
    validation,
    validation_sql,
)
from touchline.plans.dataset import Dataset
from touchline.sources.schemas import GAMES_SCHEMA, ROSTER_SCHEMA

MAY, JUNE = date(2022, 5, 1), date(2022, 6, 1)
EARLY = datetime(2022, 7, 1)
LATE = datetime(2022, 7, 2)

INPUT_TABLES = {
    "roster: id name club": [
        (1, "Al X", "Barca"),
        (2, "B. Y", "Nordby"),
        (3, "B. Y", "FC Nordby"),
        (4, "C. Z", "Norte"),
        (5, "Ed W", None),
        (6, "G. V", "Barca"),
        (7, "H. V", "Barca"),
        (8, "Rinlamo Jr", "Barca"),
        (9, None, "Barca"),
    ],
    "games: id_odsp date league season home_goals away_goals": [
        ("g", MAY, "L", 2021, 1, 1),
        ("g", MAY, "L", 2021, 1, 1),
        ("h", JUNE, "L", 2022, 0, 0),
        ("i", None, "L", 2022, None, 0),
    ],
    "match_events: id_event id_odsp player event_team side is_goal received_at": [
        (1, "g", "al x", "Barca", 1, 1, EARLY),
        (1, "g", "al x", "Barca", 1, 1, EARLY),
        (2, "g", "bo y", "Nordby", 2, 1, EARLY),
        (3, "h", "bo y", "Barca", 1, 1, EARLY),
        (4, "h", "cy z", "Sp. Norte", 2, 1, EARLY),
        (4, "h", "cy z", "Sp. Norte", 2, 0, LATE),
        (5, "lost", "di w", "Barca", 1, 1, EARLY),
        (6, "h", "jo v", "Barca", 1, 1, EARLY),
        (7, "h", "ko v", "Barca", 1, 2, EARLY),
        (8, "h", "mo x", None, 1, 0, EARLY),
        (9, "h", "Rinlamo", "Barca", 1, 0, EARLY),
        (10, "h", "NA", "Barca", 1, 0, EARLY),
        (11, "h", None, "Barca", 1, 1, EARLY),
        (12, "h", "al x", "Barca", 1, 0, EARLY),
    ],
    "link_reviews: review_id player id is_match": [
        (1, "al x", 1, 0),
        (2, "al x", 1, 1),
        (3, "di w", 5, 0),
        (4, "mo x", 1, 1),
        (5, "bo y", 7, 1),
        (6, "cy z", 4, None),
    ],
    "roster_updates: update_id changed_at id removed name club": [
        (1, EARLY, 3, True, None, None),
        (2, EARLY, 6, False, "J. V", "Barca"),
        (3, EARLY, 1, False, "Al X", "Norte"),
    ],
    "club_history: spell_id id club from_date to_date": [
        (1, 2, "FC Nordby", None, MAY),
        (2, 2, "Barca", JUNE, None),
        (3, 2, "Barca", MAY, None),
        (4, 3, "Nordby", JUNE, MAY),
    ],
    "lineups: lineup_id id_odsp player team minutes": [
        (1, "g", "al x", "FC Barca", 90),
        (2, "g", "al x", "Barca", 30),
        (3, "i", "al x", "Barca", 15),
        (4, "h", "al x", "Barca", 0),
        (5, "h", "RINLAMÓ", "Barca", 90),
        (6, "h", "jo vv", "Barca", 90),
        (7, "h", "ko va", "Barca", 90),
        (8, "h", "ko vb", "Barca", 90),
    ],
}

EXPECTED_ROWS = {
    diagnostics.linkage_funnel: [
        (1, 1, 1, 1, 8, 8),
        (2, 2, 1, 2, 7, 6),
        (3, 1, 1, 1, 6, 5),
        (4, 1, 1, 1, 5, 4),
    ],
    diagnostics.doubtful_links: [
        ("bo y", 2, 2, False, False, False, True),
        ("bo y", 3, 2, False, False, False, True),
        ("cy z", 4, 3, True, False, False, False),
        ("di w", 5, 4, True, True, False, False),
    ],
    diagnostics.link_precision_by_round: [
        (0, 2, 2, 1.0),
        (1, 1, 1, 1.0),
        (4, 1, 0, 0.0),
    ],
    diagnostics.link_coverage_by_season: [
        ("L", 2021, 3, 3, 3, 3, 1.0),
        ("L", 2022, 10, 3, 4, 1, 0.25),
    ],
    diagnostics.goal_attribution_balance: [
        ("no_game", 1, 0),
        ("no_player", 1, 0),
        ("unlinked", 1, 0),
        ("other_team", 1, 0),
        ("once", 3, 5),
        ("several", 1, 4),
    ],
    diagnostics.unmatched_player_reasons: [
        ("jo v", 2, 2, 1, "ambiguous"),
        ("ko v", 2, 2, 1, "ambiguous"),
        ("mo x", 1, 0, 0, "taken"),
        ("Rinlamo", 0, 0, 0, "name_format"),
        ("NA", 0, 0, 0, "not_in_roster"),
    ],
    diagnostics.unmatched_roster_reasons: [
        (5, 1, 0, "no_game", False),
        (6, 2, 2, "ambiguous", True),
        (7, 2, 2, "ambiguous", True),
        (8, 0, 0, "not_in_events", True),
        (9, 0, 0, "no_name", True),
    ],
    diagnostics.ambiguous_match_keys: [
        ("name", "b. y", 1, 2, 2, 2),
        ("last_name", "y", 1, 2, 2, 2),
        ("last_name", "x", 2, 1, 2, 4),
        ("last_name", "v", 2, 2, 4, 2),
    ],
    diagnostics.team_name_gaps: [("Norte", "roster", 1), ("Sp. Norte", "events", 2)],
    diagnostics.team_alias_suggestions: [("Sp. Norte", "Norte", 1, 1)],
    validation.input_quality_report: [
        ("roster", "name_null", 1, 9),
        ("roster", "club_null", 1, 9),
        ("roster", "name_shared", 2, 9),
        ("games", "date_null", 1, 4),
        ("games", "game_repeated", 1, 4),
        ("match_events", "player_null", 1, 14),
        ("match_events", "player_placeholder", 1, 14),
        ("match_events", "team_null", 1, 14),
        ("match_events", "goal_flag_bad", 1, 14),
        ("match_events", "event_repeated", 2, 14),
        ("match_events", "game_missing", 1, 14),
    ],
    validation.score_reconciliation: [
        ("g", 1, 1, 1, 1, "agree"),
        ("h", 0, 0, 3, 0, "differ"),
        ("i", None, 0, 0, 0, "no_events"),
    ],
    validation.lineup_reconciliation: [
        ("g", "Barca", "al x", 1, 1, "listed", "al x"),
        ("g", "Nordby", "bo y", 1, 1, "no_sheet", None),
        ("h", "Sp. Norte", "cy z", 1, 0, "no_sheet", None),
        ("lost", "Barca", "di w", 1, 1, "no_sheet", None),
        ("h", "Barca", "al x", 1, 0, "listed", "al x"),
        ("h", "Barca", "Rinlamo", 1, 0, "respelled", "RINLAMÓ"),
        ("h", "Barca", "jo v", 1, 1, "respelled", "jo vv"),
        ("h", "Barca", "ko v", 1, 0, "ambiguous", None),
        ("h", "Barca", "bo y", 1, 1, "not_listed", None),
        ("h", "Barca", "NA", 1, 0, "not_listed", None),
    ],
    updates.link_changes_after_updates: [
        ("al x", 1, "changed", 1, 1, "Barca", "Norte"),
        ("bo y", 3, "removed", 2, None, "Nordby", None),
        ("jo v", 6, "added", None, 2, None, "Barca"),
        ("ko v", 7, "added", None, 4, None, "Barca"),
    ],
    linking.links_with_manual_verdicts: [
        ("al x", 1, "Barca", None, 1, "confirmed", True, False),
        ("mo x", 1, "Barca", None, None, "manual", True, False),
        ("bo y", 2, "Nordby", "Nordby", 2, "rule", False, True),
        ("bo y", 3, "Nordby", "Nordby", 2, "rule", False, True),
        ("bo y", 7, "Barca", "Barca", None, "manual", False, False),
        ("cy z", 4, "Norte", None, 3, "rule", False, False),
    ],
    linking.links_as_of_game_date: [
        ("al x", 1, "Barca", 1, 3),
        ("bo y", 2, "Nordby", 2, 1),
        ("bo y", 2, "Barca", 2, 1),
        ("cy z", 4, "Norte", 3, 2),
        ("di w", 5, None, 4, 1),
    ],
    scoring.player_season_summary: [
        ("al x", 1, 2021, 4, 1, None),
        ("al x", 1, 2022, 0, 1, -4),
        ("bo y", 2, 2021, 2, 1, None),
        ("bo y", 3, 2021, 2, 1, None),
        ("cy z", 4, 2022, 1, 1, None),
    ],
    scoring.season_top_scorers: [
        ("L", 2021, 1, "Al X", 1, 1),
        ("L", 2021, 2, "B. Y", 1, 1),
        ("L", 2021, 3, "B. Y", 1, 1),
    ],
    scoring.rolling_scoring_form: [
        ("al x", 1, "g", MAY, 1, 4, 4, 4),
        ("al x", 1, "h", JUNE, 2, 0, 4, 4),
        ("bo y", 2, "g", MAY, 1, 2, 2, 2),
        ("bo y", 3, "g", MAY, 1, 2, 2, 2),
        ("cy z", 4, "h", JUNE, 1, 1, 1, 1),
    ],
}

pytestmark = pytest.mark.usefixtures("shared_linkage")


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    dataset = {}
    for table_spec, rows in INPUT_TABLES.items():
        table_name, columns = table_spec.split(": ")
        dataset[table_name] = [
            dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
    return worlds.write(dataset, tmp_path_factory.mktemp("season"))


@pytest.fixture(scope="module")
def summary(spark):
    columns = "id position height wage finishing player sum_goals num_of_games".split()
    rows = [
        (1, "ST", "6'0", "€3K", 71, "a", 12, 12),
        (2, "ST", "6'0", "€1.8K", 77, "b", 18, 36),
        (3, "CB", "6'0", None, 74, "c", 15, 20),
        (4, "CB", "5'9", "€1", 10, "d", 10, 10),
    ]
    totals_ddl = "player string, sum_goals long, num_of_games long"
    schema = StructType.fromDDL(f"{ROSTER_SCHEMA.toDDL()}, {totals_ddl}")
    return table(spark, schema, [dict(zip(columns, row)) for row in rows])


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, season_dir, job):
    assert_same_rows(job(spark, season_dir).collect(), EXPECTED_ROWS[job])


def test_event_attribution_team_spells_goal_rates_and_name_forms(spark, season_dir):
    attributed_df = scoring.events_with_roster_ids(spark, season_dir).filter(
        "id_event IN (1, 2, 3, 5)"
    )
    assert rows_of(attributed_df, "id_event", "season", "id") == [
        *[(1, 2021, 1)] * 2,
        *[(2, 2021, 2), (2, 2021, 3), (3, 2022, None), (5, None, 5)],
    ]
    spells_df = (
        scoring.player_team_spells(spark, season_dir)
        .filter("player = 'bo y'")
        .drop("player")
    )
    assert rows_of(spells_df) == [
        (1, "Nordby", MAY, MAY, 1),
        (2, "Barca", JUNE, JUNE, 1),
    ]
    goal_rates_df = scoring.goals_per_ninety(spark, season_dir, above=1)
    assert rows_of(goal_rates_df) == [("al x", 1, 2, 45, 1, 2.0)]
    name_forms_df = spellings.roster_name_forms(spark, season_dir).filter(
        "id IN (1, 2, 8, 9)"
    )
    assert [row[-1] for row in rows_of(name_forms_df)] == [
        "full",
        "initialled",
        "one_word",
        None,
    ]


def test_keyed_lookup_for_large_lineups_matches_reference_sql(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    reconciled_df = lineups.reconcile_names(
        data.events, data.table("lineups"), short_sheet=8
    )
    assert (
        assert_matches_sql(
            reconciled_df, validation_sql.RECONCILED_LINEUPS, awkward_dir
        )
        > 0
    )


def test_scoring_by_attribute(summary):
    assert_same_rows(
        analyses.goal_histogram_by_height(summary).collect(),
        [("6'0", 11, 2, 2 / 3), ("6'0", 16, 1, 1 / 3)],
    )
    assert rows_of(analyses.goals_by_skill_band(summary)) == [
        ("finishing", 70, 3, 15.0, 45 / 68)
    ]
    assert rows_of(analyses.goals_by_position_and_height(summary)) == [
        ("all", None, None, 3, 45, 15.0),
        ("both", "CB", "6'0", 1, 15, 15.0),
        ("both", "ST", "6'0", 2, 30, 15.0),
        ("height", None, "6'0", 3, 45, 15.0),
        ("position", "CB", None, 1, 15, 15.0),
        ("position", "ST", None, 2, 30, 15.0),
    ]
    assert rows_of(analyses.rank_best_value_scorers(summary)) == [
        ("ST", 1, "b", 2, 18, 1800.0, 100.0),
        ("ST", 2, "a", 1, 12, 3000.0, 250.0),
    ]
    assert_same_rows(
        analyses.compute_skill_goal_correlations(summary).filter("n = 3").collect(),
        [("finishing", 3, 1.0, -1.0), ("height_cm", 3, None, None)],
    )


def test_team_strength_after_one_iteration(spark):
    game = {
        "id_odsp": "g",
        "home_team": "A",
        "away_team": "B",
        "home_goals": 3,
        "away_goals": 1,
    }
    ratings_df = compute_team_strength(
        table(spark, GAMES_SCHEMA, [game, game]), sweeps=1
    )
    assert_same_rows(
        ratings_df.collect(), [("A", 1, 5 / 4, 3 / 3.5), ("B", 1, 3 / 4, 5 / 4.5)]
    )
