"""Test the toxicity classifier on held-out texts. The toxic words are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import area_under_roc
from tests.llm.corpora import make_documents_df, random_text
from tests.support import rows_of
from touchline.llm import jobs, toxicity
from touchline.llm.text_cnn import CnnSettings, TextCnn, hash_words
from touchline.llm.toxicity import ToxicitySettings, drop_toxic, score_toxicity
from touchline.sources.tables import create_literal_df, read_table

LABELS_SCHEMA = "doc_id long, toxic int"


def make_examples(texts):
    hashes, word_indices, offsets = hash_words(pa.array(texts))
    return np.split(hashes[word_indices], offsets[1:-1])


def train_network(texts, labels, **settings):
    network = TextCnn(make_examples(texts), np.array(labels), CnnSettings(**settings))
    network.train(make_examples(texts), np.array(labels))
    return network


def wrap_in_random_text(rng, phrase):
    return f"{random_text(rng, rng.randrange(30))} {phrase} {random_text(rng, rng.randrange(30))}"


def test_gradients_match_finite_differences(monkeypatch):
    rng = random.Random(1)
    texts = [random_text(rng, 12, vocabulary=20) for _ in range(6)]
    labels = np.array([0, 1] * 3)
    network = train_network(texts, labels, min_steps=10)
    monkeypatch.setattr(network, "_own_part", lambda rows, _: np.zeros(rows.shape))
    network.filter_bias += 2
    network.output += np.linspace(-0.3, 0.3, len(network.output), dtype=np.float32)
    dense_grads, row_indices, row_grads = network.gradients(
        make_examples(texts), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    embedding_grads[-1] = 0

    def compute_loss():
        return -np.log(abs(1 - labels - network.scores(pa.array(texts)))).mean()

    param_names = ["filters", "filter_bias", "output", "output_bias", "embeddings"]
    for name, gradient in zip(param_names, [*dense_grads, embedding_grads]):
        weights = getattr(network, name)
        grad_norm = np.linalg.norm(gradient)
        base_loss = compute_loss()
        weights += 5e-4 * gradient / grad_norm
        assert (compute_loss() - base_loss) / 5e-4 == pytest.approx(grad_norm, rel=0.05)
        weights -= 5e-4 * gradient / grad_norm


def test_wide_filters_learn_word_order():
    rng = random.Random(2)
    labels = [i % 2 for i in range(1200)]
    texts = [
        wrap_in_random_text(rng, "you grelch" if label else "grelch you")
        for label in labels
    ]
    network = train_network(
        texts[:1000], labels[:1000], min_steps=1500, embedding_rate=2.0
    )
    assert (
        (network.scores(pa.array(texts[1000:])) > 0.5) == labels[1000:]
    ).mean() > 0.95


def test_detects_single_toxic_word_in_long_text():
    rng = random.Random(3)
    labels = [int(i % 5 == 0) for i in range(400)]
    network = train_network(
        [wrap_in_random_text(rng, "grelch" * label) for label in labels], labels
    )
    long_text = random_text(rng, 200_000)
    texts = [long_text, f"{long_text} GRELCH!", "", f"Grelching, {long_text}"]
    scores = network.scores(pa.array(texts))
    assert scores[1] > 0.9 and scores[3] > scores[0] and max(scores[0], scores[2]) < 0.3
    unbatched_scores = [network.scores(pa.array([text]))[0] for text in texts]
    assert unbatched_scores == pytest.approx(scores, abs=1e-5)


def test_auc_and_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = jobs.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    held_out = scored_df.where("held_out").toArrow().to_pandas()
    assert area_under_roc(held_out.toxic, held_out.score) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
    assert (held_out.predicted == (held_out.score >= 0.3)).all()


def test_per_language_thresholds_separate_labels(spark):
    scores_by_lang = {
        "en": (0.1, 0.9),
        "de": (0.7, 0.95),
        None: (0.05, 0.2),
        "rare": (0.1, 0.2),
    }
    rows = [
        (lang, scores_by_lang[lang][toxic], toxic)
        for lang in scores_by_lang
        for toxic in (0, 1, 0, 1)
    ][:-1]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = create_literal_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = toxicity.tune_language_thresholds(
        scored_df, scored_df, min_per_label=2
    )
    assert rows_of(thresholds_df, "lang", "threshold") == [
        (None, 0.2),
        ("de", 0.71),
        ("en", 0.5),
    ]


def test_training_sample_respects_limits_without_truncating_texts(sample_documents):
    labels_df = sample_documents.select("doc_id", F.lit(0).alias("toxic"))
    row_limited = toxicity._sample_training_examples(
        sample_documents, labels_df, ToxicitySettings(max_examples=30)
    )
    byte_limit_settings = ToxicitySettings(max_example_bytes=50_000)
    byte_limited = toxicity._sample_training_examples(
        sample_documents, labels_df, byte_limit_settings
    )
    assert 20 < row_limited.num_rows <= 30
    assert 0 < len("".join(byte_limited["text"].to_pylist()).encode()) <= 50_000
    assert set(byte_limited["text"].to_pylist()) < {
        row.text for row in sample_documents.collect()
    }


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, odd_documents):
    rng = random.Random(4)
    synthetic_rows = [
        (100 + n, wrap_in_random_text(rng, "grelch" * (n % 4 == 0))) for n in range(300)
    ]
    labels = [(doc_id, int("grelch" in text)) for doc_id, text in synthetic_rows[:200]]
    labels += [(100, 0), (None, 1), (4, None), (5, 7), (9999, 1)]
    documents_df = odd_documents.unionByName(
        make_documents_df(spark, synthetic_rows), allowMissingColumns=True
    )
    filtered_df = drop_toxic(
        documents_df, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert filtered_df.columns == documents_df.columns
    assert rows_of(filtered_df) == [
        row for row in rows_of(documents_df) if "grelch" not in (row[1] or "")
    ]


def test_handles_empty_labels_and_empty_documents(spark, odd_documents, no_documents):
    scored_df = score_toxicity(
        odd_documents, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    expected = [(pytest.approx(0.1), False)] * odd_documents.count()
    assert rows_of(scored_df, "score", "rejected") == expected
    assert score_toxicity(
        no_documents, create_literal_df(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
