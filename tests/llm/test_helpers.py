"""Tests for word splitting, cached encoding, lookups and connected components."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, plain_words, random_text
from tests.support import rows_of
from touchline.llm import lookups, texts, tokenizing
from touchline.llm.components import smallest_reachable
from touchline.sources.tables import create_literal_df

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.PieceEncoder()


@hypothesis_settings
@given(batch=strategies.lists(EDGE_CASE_TEXTS, max_size=5))
def test_word_splitting_matches_regex(batch):
    words, offsets = texts.split_lowercase_words(pa.array(["skipped", *batch])[1:])
    actual = [word.decode() for word in words.to_pylist()]
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(plain_words, batch)
    )


def test_slices_cover_each_row_once_without_splitting_texts():
    batch = pa.array(["a" * size for size in (0, 9, 1, 0, 50, 3, 3, 3, 3, 0)])
    chunks = [batch[row_slice] for row_slice in texts.slices(batch, max_bytes=10)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == batch


@hypothesis_settings
@given(batch=strategies.lists(EDGE_CASE_TEXTS, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, batch):
    pieces = encoder.encode(pa.array(batch, pa.string()))
    ids_per_text = np.split(pieces.ids(), np.cumsum(pieces.tokens_per_text()))[:-1]
    assert [ids.tolist() for ids in ids_per_text] == list(map(encode, batch))
    assert pieces.char_counts().sum() == sum(map(len, batch))


def test_cache_collisions_and_overflow_do_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SIZE_BITS", 5)
    rng = random.Random(1)
    encoder = tokenizing.PieceEncoder()
    for _ in range(200):
        long_word = "x" * rng.randrange(28, 34) + rng.choice("ab\0")
        text = f"{random_text(rng, rng.randrange(60), vocabulary=200)} {long_word}"
        assert encoder.encode(pa.array([text])).ids().tolist() == encode(text)


def test_alphabetic_characters_match_reference_tokenizer(encoder, encode):
    text = " ".join(f"a{chr(code_point)}e" for code_point in range(1, 0x600))
    assert encoder.encode(pa.array([text])).ids().tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.PieceEncoder(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("heavy_keys", [100, 1])
def test_skew_aware_lookup_is_independent_of_heavy_key_limit(
    spark, monkeypatch, heavy_keys
):
    monkeypatch.setattr(lookups, "HEAVY_KEYS", heavy_keys)
    df = create_literal_df(
        spark, [("hot",), ("hot",), ("cold",), (None,), ("new",)], "key string"
    )
    lookup_df = create_literal_df(
        spark, [("hot", 9), ("cold", 1), (None, 2)], "key string, n long"
    )
    expected = [(None, 2), ("cold", 1), ("hot", 9), ("hot", 9), ("new", None)]
    assert rows_of(lookups.skew_aware_lookup(df, lookup_df, "key", "n")) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *[(150, node) for node in range(100, 150)]]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    expected = [
        (node, min(component))
        for component in brute_force.components(edges)
        for node in component
    ]
    result_df = smallest_reachable(
        create_literal_df(spark, [*edges, *edges, (500, 500)], "a long, b long")
    )
    assert rows_of(result_df) == sorted(pair for pair in expected if pair[0] != pair[1])
