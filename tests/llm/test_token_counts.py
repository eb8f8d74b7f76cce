"""Test incremental segment tree token counts against fully re-encoding each edited text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import sort_rows, rows_of
from touchline.llm import token_counts
from touchline.llm.token_counts import apply_edits, count_tokens
from touchline.llm.tokenizing import PieceEncoder
from touchline.sources.scratch import stage

LONGER_TEXTS = strategies.builds(
    str.__mul__, EDGE_CASE_TEXTS, strategies.sampled_from([1, 1, 8])
)
EDITS = strategies.fixed_dictionaries(
    {
        "start": strategies.integers(0, 150),
        "length": strategies.sampled_from([0, 1, 2, 30, 500]),
        "replacement": LONGER_TEXTS,
    }
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder()


def make_edits_column(*edits):
    return F.array(*[F.struct(*map(F.lit, edit)) for edit in edits])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=LONGER_TEXTS, edits=strategies.lists(EDITS, max_size=6))
def test_incremental_count_matches_full_reencoding(encoder, encode, text, edits):
    (tree,) = token_counts._build_trees(encoder.encode(pa.array([text])))
    document = token_counts._Document(text, tree, edits)
    token_counts._apply_edits_in_rounds([document], encoder)
    for edit in edits:
        text = (
            text[: edit["start"]]
            + edit["replacement"]
            + text[edit["start"] + edit["length"] :]
        )
    assert (document.text, tree.chars[1], tree.tokens[1]) == (
        text,
        len(text),
        len(encode(text)),
    )
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_edits_to_persisted_trees_reencode_only_a_small_window(spark, encode):
    text = random_text(random.Random(1), 100_000)
    counts_df = stage(count_tokens(make_documents_df(spark, [(1, text)])))
    for start in (300_000, 17):
        counts_df = stage(
            apply_edits(counts_df, make_edits_column((start, 5, " a new phrase")))
        )
        previous_text = text
        text = text[:start] + " a new phrase" + text[start + 5 :]
        row = counts_df.first()
        assert (row.text, row.n_tokens) == (text, len(encode(text)))
        assert (
            row.tokens_before == len(encode(previous_text))
            and 0 < row.reencoded_chars < 200
        )


def test_handles_null_and_out_of_bounds_edits(spark):
    edits = make_edits_column(
        (None, 1, "never"), (-2, 3, None), (99, None, "!"), (1, -5, "-")
    )
    edited_df = count_tokens(make_documents_df(spark, [(1, "abc"), (2, None)]), edits)
    assert rows_of(edited_df, "text", "n_tokens") == [("!-", 2), ("b-c!", 4)]


def test_raises_when_text_and_tree_are_out_of_sync(spark):
    stale_df = count_tokens(make_documents_df(spark, [(1, "short")])).withColumn(
        "text", F.lit("longer")
    )
    with pytest.raises(PythonException, match="without its tree"):
        apply_edits(stale_df, make_edits_column((0, 0, "x"))).collect()


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, encode):
    expected = [(doc_id, len(encode(text))) for doc_id, text, *_ in edge_case_rows()]
    assert rows_of(count_tokens(odd_documents), "doc_id", "n_tokens") == sort_rows(
        expected
    )
    assert count_tokens(no_documents).isEmpty()
