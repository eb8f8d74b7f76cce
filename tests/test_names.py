"""Test the text normalization rules for names, teams and measurements."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows_of
from tests.worlds import make_events_df, make_roster_df
from touchline.functions import names, text
from touchline.sources.tables import create_literal_df


def apply(spark, column_fn, values):
    df = create_literal_df(spark, [(value,) for value in values], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_roster_last_name_is_normalized_twice(spark):
    assert rows_of(make_roster_df(spark, (1, "A. Ðoko")), "name", "last_name") == [
        ("a. ðoko", "doko")
    ]


def test_event_player_name_is_not_normalized(spark):
    events = make_events_df(spark, ("Éli Ox-Bow", None))
    assert rows_of(events, "player", "name", "last_name") == [
        ("Éli Ox-Bow", "É. Ox-Bow", "Ox-Bow")
    ]


def test_no_accented_letters_outside_scanned_unicode_planes():
    assert not any(
        " WITH" in unicodedata.name(chr(code), "") for code in range(0x20000, 0x110000)
    )


def test_roster_name_and_last_name_share_name_family_for_all_characters(spark):
    characters = [
        chr(code) for code in range(0x20000) if unicodedata.name(chr(code), None)
    ]
    raw_df = create_literal_df(
        spark, [(f"A. x{char}",) for char in characters], "raw string"
    )
    name = F.col("name")
    mismatched_df = (
        raw_df.repartition(8)
        .withColumn("name", names.normalize_name(F.col("raw")))
        .filter(
            names.name_family(name)
            != names.name_family(names.normalized_last_name(name))
        )
    )
    assert mismatched_df.collect() == []


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" .-aJrÐðé𝔘Σ", max_size=8), min_size=30))
def test_player_name_and_join_keys_share_name_family(spark, players):
    def get_distinct_families(player):
        keys = [player, names.initial_key(player), names.last_name_key(player)]
        return F.array_distinct(F.array(*map(names.name_family, keys)))

    assert all(
        len(families) == 1
        for families in apply(spark, get_distinct_families, players).values()
    )
