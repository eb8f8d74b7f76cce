"""Test that ordered computations return the same results for every slice configuration."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from touchline.operators.sequences import (
    SliceConfig,
    with_row_number,
    with_running_totals,
    runs,
)
from touchline.sources.tables import create_literal_df

RNG = random.Random(3)
SERIES = {
    "hot": [RNG.choice([0, 0, 0, 1, 2]) for _ in range(90)],
    "constant": [1] * 25,
    "single": [4],
    "": [-1, 3, 3],
}
parametrize_slicings = pytest.mark.parametrize(
    "slicing",
    [
        SliceConfig(),
        SliceConfig(0, 1),
        SliceConfig(0, 6),
        SliceConfig(0, 70),
        SliceConfig(30, 6),
    ],
    ids=str,
)


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (key, *entry) for key, values in SERIES.items() for entry in enumerate(values)
    ]
    return create_literal_df(
        spark, RNG.sample(records, len(records)), "key string, at int, value int"
    )


@parametrize_slicings
def test_running_totals(rows, slicing):
    expected = [
        (key, i, value, i + 1, sum(values[: i + 1]), sum(values[max(i - 4, 0) : i + 1]))
        for key, values in SERIES.items()
        for i, value in enumerate(values)
    ]
    totals_df = with_running_totals(
        rows, ["key"], ["at"], F.col("value"), recent=5, slicing=slicing
    )
    assert rows_of(totals_df) == sorted(expected)


@parametrize_slicings
def test_runs_group_consecutive_equal_values(rows, slicing):
    expected = []
    for key, values in SERIES.items():
        value_runs = groupby(range(len(values)), key=values.__getitem__)
        for run_no, (value, positions) in enumerate(value_runs, 1):
            positions = list(positions)
            expected.append(
                (key, run_no, value, positions[0], positions[-1], len(positions))
            )
    assert rows_of(runs(rows, ["key"], ["at"], "value", slicing)) == sorted(expected)


@parametrize_slicings
def test_with_row_number(rows, slicing):
    numbered_df = with_row_number(rows, ["key"], ["at"], slicing)
    assert rows_of(numbered_df) == rows_of(rows.withColumn("row_no", F.col("at") + 1))
