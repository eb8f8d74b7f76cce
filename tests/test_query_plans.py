"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from touchline.operators import hot_keys
from touchline.operators.match_rules import STANDARD_CASCADE, STRICT_CASCADE
from touchline.operators.matching import Matcher, select_player_keys
from touchline.operators.summary import team_totals
from touchline.plans.dataset import Dataset

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SLOW_NODES = (
    "Python",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_totals_scan_four_columns_once_and_shuffle_appearances_twice(
    spark, tiny_dir, settings
):
    settings(NO_BROADCAST)
    data = Dataset(spark, tiny_dir)
    plan = get_physical_plan(team_totals(data.events, data.games))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "id_odsp:string,event_team:string,player:string,is_goal:int",
        "id_odsp:string,date:date",
    ]
    # Two shuffles of appearances, two of games and one of the totals.
    assert plan.count("Exchange") == 5
    assert not any(node in plan for node in SLOW_NODES)


@pytest.mark.parametrize(
    "cascade", [STANDARD_CASCADE, STRICT_CASCADE], ids=["standard", "strict"]
)
def test_cascade_uses_one_shuffle_and_no_joins(spark, tiny_dir, cascade):
    data = Dataset(spark, tiny_dir)
    plan = get_physical_plan(
        Matcher(select_player_keys(data.events), data.roster, cascade).match(cascade)
    )
    assert plan.count("Exchange") == 1
    assert not any(node in plan for node in ("Join", *SLOW_NODES))


def test_oversized_name_families_avoid_window_functions(spark, tiny_dir):
    data = Dataset(spark, tiny_dir)
    matcher = Matcher(select_player_keys(data.events), data.roster, max_family_rows=0)
    assert matcher._ordinary.isEmpty()
    matcher._ordinary = None
    assert "Window" not in get_physical_plan(matcher.match(STANDARD_CASCADE))


def test_join_aggregate_allows_aqe_skew_join(spark, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = hot_keys.join_aggregate(skewed_df, counts_df, "key").agg(
        F.sum("id"), F.max("count")
    )
    assert tuple(joined_df.collect()[0]) == (sum(range(100_000)), 90_001)
    assert "skew=true" in get_physical_plan(joined_df)


def test_window_group_limit_applies_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = get_physical_plan(hot_keys.top_n_per_group(df, ["key"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
