"""Test that hot keys never send most rows to a single task.

Broadcast joins are disabled and Spark is allowed to coalesce partitions.
"""

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tests.worlds import make_games_df, make_roster_df
from touchline.operators import attribution, hot_keys, quality
from touchline.operators.matching import link
from touchline.operators.prepare import prepare_events
from touchline.operators.summary import appearances
from touchline.plans import profiles
from touchline.sources.schemas import MATCH_EVENTS_SCHEMA
from touchline.sources.scratch import stage
from touchline.sources.tables import read_table

SKEWED_ROW_COUNT = 3 * hot_keys.HOT_ROWS


@pytest.fixture(autouse=True)
def plain_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def generate_events(spark, row_count, event_id_expr, game_id_expr):
    return (
        spark.range(row_count)
        .selectExpr(
            f"{event_id_expr} AS id_event",
            f"{game_id_expr} AS id_odsp",
            "'al x' AS player",
            "'Barca' AS event_team",
            "2 AS side",
            "1 AS is_goal",
            "timestamp_ntz'2022-01-01' AS received_at",
        )
        .to(MATCH_EVENTS_SCHEMA)
    )


def assert_balanced_partitions(df, expected_count):
    """Assert that ``df`` has ``expected_count`` rows and each partition holds less than half.

    This checks the tasks that produce ``df``; a later sort or aggregation would hide their skew.
    """
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).toArrow()["task"].value_counts()
    )
    sizes = partition_counts.field("counts").to_pylist()
    assert sum(sizes) == expected_count and max(sizes) < expected_count / 2


@pytest.fixture(scope="module")
def flooded_dir(spark, tmp_path_factory):
    """Write two heavily duplicated events: one for a known game and one for an unknown game."""
    data_dir = tmp_path_factory.mktemp("flooded")
    events = generate_events(spark, 2 * SKEWED_ROW_COUNT, "id % 2", "string(id % 2)")
    events.write.parquet(f"{data_dir}/match_events.parquet")
    make_games_df(spark, ("0", None, None, 2021, "Barca")).write.parquet(
        f"{data_dir}/games.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how):
    for name, value in {"HOT_ROWS": 5, "MAX_HOT_KEYS": 4, "_ROWS_PER_LANE": 3}.items():
        monkeypatch.setattr(hot_keys, name, value)
    left_df = spark.range(100).selectExpr(
        "nullif(int(sqrt(id)), 8) AS key", "id - 50 AS lot"
    )
    right_df = spark.range(12).selectExpr(
        "nullif(int(id % 5) * 2, 8) AS its_key", "id AS partner"
    )
    expected_df = left_df.join(right_df, F.expr("key <=> its_key"), how).drop("its_key")
    salted_df = hot_keys.skew_join(
        left_df, right_df.toDF("key", "partner"), ["key"], how
    )
    assert rows_of(salted_df) == rows_of(expected_df)


def test_attribution_is_balanced_for_name_with_many_ids_at_one_club(spark):
    events = prepare_events(stage(generate_events(spark, 1000, "id", "string(id)")))
    roster = make_roster_df(
        spark, *[(roster_id, "A. X", "Barca") for roster_id in range(200)]
    )
    linkage = link(events, roster)
    games = make_games_df(spark)
    assert_balanced_partitions(
        attribution.attribute_events(events, games, linkage), 200_000
    )
    assert_balanced_partitions(
        attribution.expand_by_link(appearances(events), linkage), 200_000
    )
    assert (
        attribution.count_goals_by_position(events, games, linkage, roster)
        .first()
        .goals
        == 200_000
    )


@pytest.mark.parametrize(
    "job", [profiles.events_without_game, profiles.events_on_wrong_side]
)
def test_joining_duplicate_events_to_games_is_balanced(spark, flooded_dir, job):
    assert_balanced_partitions(job(spark, flooded_dir), SKEWED_ROW_COUNT)


def test_duplicate_events_are_validated_with_one_full_scan(spark, flooded_dir):
    events, games = (
        read_table(spark, flooded_dir, name) for name in ("match_events", "games")
    )
    validated_df = quality.with_status(events, games)
    assert_balanced_partitions(
        validated_df.filter("status = 'copy'"), 2 * SKEWED_ROW_COUNT - 2
    )
    plan = validated_df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert ["commentary" in scan for scan in scans] == [True, False]


def test_players_sharing_initial_and_club_do_not_cause_row_explosion(spark):
    names = [f"a{i} x" for i in range(40_000)]
    events = spark.range(40_001).selectExpr(
        "concat('a', id, ' x') AS player", "'B' AS event_team"
    )
    roster = make_roster_df(
        spark, *[(n, name, "B") for n, name in enumerate([*names, "A. X"])]
    )
    assert link(events, roster).links.filter("match_round = 2").count() == 40_001
