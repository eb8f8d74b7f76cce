"""Test that the duplicate prefilter loses no rows and has no false negatives, even if saturated."""

import pytest

from tests.support import sort_rows, rows_of
from touchline.operators import sieve


@pytest.mark.parametrize(
    ("words", "most_caught"), [(sieve.SIEVE_WORDS, 110), (1, 1000)]
)
def test_flags_all_rows_with_duplicate_keys(spark, monkeypatch, words, most_caught):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id % 950, 0) AS key", "id")
    possible_duplicates, unique_rows = map(
        rows_of, sieve.split_possible_duplicates(df, ["key"])
    )
    assert sort_rows(possible_duplicates + unique_rows) == rows_of(df)
    assert all(50 <= row_id < 950 for _, row_id in unique_rows)
    assert len(possible_duplicates) <= most_caught
