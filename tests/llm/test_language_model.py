"""Test the GRU against a step-by-step reference and the scores against unigram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, edge_case_rows, plain_words
from tests.support import assert_same_rows, rows_of
from touchline.llm import jobs
from touchline.llm.gru import END_SYMBOL, Gru, GruShape
from touchline.llm.language_model import train_language_model

SMALL_SHAPE = GruShape(
    hidden=5, shared_classes=2, class_size=3, single_classes=2, window=4
)


def random_network(shape=SMALL_SHAPE):
    rng = np.random.default_rng(1)
    network = Gru(shape, np.ones(shape.symbols), dtype=np.float64)
    network.set_flat_weights(rng.normal(0, 0.7, len(network.flat_weights())))
    return network


def reference_log_probability(network, symbols):
    """Compute the log probability of one text without batching or windowing."""
    weights = network.weights
    state = np.zeros(network.shape.hidden)
    total = 0.0

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)

    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = (
            weights["from_input"] @ weights["embeddings"][previous]
            + weights["gate_bias"][:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        hidden_proj = (weights["from_state"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_probs = softmax(weights["to_class"] @ state + weights["class_bias"][:, 0])
        in_class_probs = softmax(
            weights["to_symbol"] @ state + weights["symbol_bias"][:, :, 0]
        )
        probs = np.append(
            class_probs[: len(in_class_probs), None] * in_class_probs,
            class_probs[len(in_class_probs) :],
        )
        assert probs.sum() == pytest.approx(1)
        total += np.log(probs[symbol])
    return total


def reference_baseline_columns(counts, text):
    token_counts = [counts[token] for token in [*plain_words(text), None]]
    total_count = counts.total()
    base_score = sum(
        math.log10((n + 0.1) / (total_count + 0.1 * (len(counts) + 1)))
        for n in token_counts
    )
    return len(token_counts), sum(n > 0 for n in token_counts), base_score


def test_hidden_state_carries_across_windows_and_resets_between_texts():
    rng = np.random.default_rng(2)
    network = random_network()
    texts = [
        [*rng.integers(1, SMALL_SHAPE.symbols, size), END_SYMBOL]
        for size in (0, 30, 3, 4, 17, 0, 9, 12)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = network.log_likelihoods(np.concatenate(texts).astype(np.uint16), offsets)
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts]
    )


def test_gradients_match_finite_differences():
    network = random_network(GruShape(5, 2, 3, 2, window=9, training_lanes=1))
    symbols = np.array([3, 7, 1, END_SYMBOL, 6, 2, 5, 4, END_SYMBOL], np.uint16)
    (gradients,) = network.gradients(symbols)
    initial_weights = network.flat_weights()

    def loss(weights):
        network.set_flat_weights(weights)
        return -network.log_likelihoods(symbols, np.array([0, 4, 9])).sum() / 9

    perturbations = 1e-6 * np.eye(len(initial_weights))
    numerical_grads = [
        (loss(initial_weights + delta) - loss(initial_weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.concatenate([grad.ravel() for grad in gradients]) == pytest.approx(
        numerical_grads, abs=1e-7
    )


def test_data_parallel_training_learns_word_order(spark):
    def make_sequential_text(rng):
        start = rng.randrange(40)
        return " ".join(f"n{(start + step) % 40}" for step in range(50))

    rng = random.Random(3)
    train_df = make_documents_df(
        spark, [(n, make_sequential_text(rng)) for n in range(6000)]
    ).repartition(3)
    model = train_language_model(train_df, GruShape(training_lanes=16))
    ordered_text = make_sequential_text(rng)
    shuffled_text = " ".join(rng.sample(ordered_text.split(), 50))
    ordered, shuffled = sorted(
        model.score(
            make_documents_df(spark, [(1, ordered_text), (2, shuffled_text)])
        ).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score > shuffled.score and ordered.perplexity < 2
    )


def test_model_beats_unigram_baseline_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    texts = dict(rows_of(sample_documents, "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in [*plain_words(texts[doc_id]), None]
    )
    scores_df = jobs.language_model_scores(spark, sample_dir).cache()
    assert_same_rows(
        rows_of(
            scores_df,
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
        ),
        [
            (
                doc_id,
                held_out[doc_id],
                counts.total(),
                *reference_baseline_columns(counts, texts[doc_id]),
            )
            for doc_id in texts
        ],
    )
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > base_score


@pytest.mark.parametrize(
    "shape", [SMALL_SHAPE, GruShape()], ids=["most words unlisted", "all listed"]
)
def test_untrained_network_matches_unigram_baseline_on_edge_cases(odd_documents, shape):
    train_texts = [row[1] for row in edge_case_rows() if row[3] == "a"]
    counts = Counter(
        token for text in train_texts for token in [*plain_words(text), None]
    )
    model = train_language_model(
        odd_documents.filter("source = 'a'"), shape, learning_rate=0
    )
    scores = model.score(odd_documents).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores],
        [
            (row[0], *reference_baseline_columns(counts, row[1]))
            for row in edge_case_rows()
        ],
    )
    assert [row.score for row in scores] == pytest.approx(
        [row.base_score for row in scores], 1e-5
    )


def test_handles_empty_training_and_scoring_input(spark, no_documents):
    model = train_language_model(no_documents)
    (row,) = model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(no_documents).isEmpty()
