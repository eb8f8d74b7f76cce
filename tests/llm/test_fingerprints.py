"""Tests for threshold-scaled sketches, checked against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, random_text
from tests.support import rows_of
from touchline.llm import fingerprints
from touchline.llm.fingerprints import containment, estimate_jaccard, sketch
from touchline.sources.tables import create_literal_df


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compare_sketches(spark, first, second, fraction):
    pair_df = create_literal_df(spark, [(first, second)], "a string, b string")
    sketches_df = pair_df.select(
        sketch("a", fraction).alias("a"), sketch("b", fraction).alias("b")
    )
    metrics = [containment("a", "b"), containment("b", "a"), estimate_jaccard("a", "b")]
    return sketches_df.select(metrics).first()


@pytest.mark.parametrize(
    ("fraction", "error"), [(1, 1e-12), (fingerprints.SAMPLE_FRACTION, 0.08)]
)
def test_containment_detects_passage_in_much_larger_text(spark, fraction, error):
    rng = random.Random(1)
    passage = random_text(rng, 1500)
    small = f"{passage} {random_text(rng, 500)}"
    large = f"{random_text(rng, 100_000)}\n{passage.upper()}"
    a, b = shingles(small), shingles(large)
    exact = [len(a & b) / len(shingle_set) for shingle_set in (a, b, a | b)]
    assert compare_sketches(spark, small, large, fraction) == pytest.approx(
        exact, abs=error
    )
    assert exact[0] > 0.7 > 0.02 > exact[2]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    df = make_documents_df(spark, [(1, random_text(random.Random(2), 4000))])
    all_hashes, sampled_hashes = df.select(
        sketch(fraction=1), sketch(fraction=0.1)
    ).first()
    assert sampled_hashes == [value for value in all_hashes if value < 0.1 * 2**63]
    assert len(sampled_hashes) == pytest.approx(400, rel=0.2)


def test_merged_sketches_of_overlapping_parts_equal_full_sketch(spark):
    words = random_text(random.Random(3), 900).split()
    parts = [" ".join(part) for part in (words[:504], words[500:], words)]
    df = create_literal_df(spark, [parts], "a string, b string, whole string")
    merged_col = fingerprints.merge(sketch("a"), sketch("b"))
    merged_sketch, full_sketch = df.select(merged_col, sketch("whole")).first()
    assert merged_sketch == full_sketch != []


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [(None, " \n", (1, 1, 1)), ("", "some", (0, 0, 0)), ("A  b", "a b\n", (1, 1, 1))],
)
def test_texts_shorter_than_one_shingle(spark, first, second, expected):
    assert compare_sketches(spark, first, second, 1) == expected


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    hex_df = odd_documents.select("doc_id", fingerprints.sketch_to_hex(sketch()))
    hex_by_id = dict(hex_df.collect())
    assert (
        hex_by_id[1] == hex_by_id[2] == hex_by_id[3] == ""
        and hex_by_id[8] == hex_by_id[9] != ""
    )
    assert all(len(hex_sketch) % 16 == 0 for hex_sketch in hex_by_id.values())
    assert "Python" not in hex_df._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.containment_in_corpus(no_documents, odd_documents).isEmpty()
    unmatched_df = fingerprints.containment_in_corpus(odd_documents, no_documents)
    assert unmatched_df.agg(F.count("*"), F.max("containment")).first() == (
        odd_documents.count(),
        0,
    )


def test_corpus_containment_uses_union_of_documents(spark):
    text_a, text_b, unseen_text = (
        random_text(random.Random(seed), 104) for seed in (4, 5, 6)
    )
    corpus_df = make_documents_df(spark, [(1, text_a), (2, text_b), (3, text_b)])
    query_df = make_documents_df(
        spark, [(7, f"{text_a} {text_b}"), (8, unseen_text), (9, None)]
    )
    assert rows_of(
        fingerprints.containment_in_corpus(query_df, corpus_df, fraction=1)
    ) == [
        (7, 204, 200, 200 / 204),
        (8, 100, 0, 0.0),
        (9, 0, 0, 0.0),
    ]
