"""Detect toxic documents with a CNN classifier and per-language thresholds.

The model is trained on a bounded sample of the labelled texts, then scores every text in full.
Text is its only input. Thresholds are calibrated afterwards on all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import texts
from touchline.llm.lookups import skew_aware_lookup
from touchline.llm.text_cnn import CnnSettings, TextCnn, hash_words
from touchline.sources.scratch import stage

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity classifier.

    The training set is sampled by hash and holds at most ``max_examples`` distinct, untruncated
    texts totalling at most ``max_example_bytes``. A language gets its own threshold if it has at
    least ``min_per_label`` documents in each class (toxic and clean).
    """

    max_examples: int = 16_000
    max_example_bytes: int = 48 << 20
    min_per_label: int = 10
    network: CnnSettings = CnnSettings()


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``doc_id, lang, score, threshold, rejected`` per row, even for duplicate or null ids.

    ``labels`` has ``doc_id`` and ``toxic``. Values other than 0 and 1 are ignored, and 1 takes
    precedence if a document has both. ``score`` ranges from 0 to 1, and null text is scored as an
    empty string. A null ``lang`` is treated as a separate language. If the training set has only
    one class, every text gets the base rate; if it is empty, nothing is rejected.
    """
    return _score_documents(documents, labels, settings).select(
        "doc_id", "lang", "score", "threshold", "rejected"
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` rejects and return the rest unchanged."""
    scored = _score_documents(documents, labels, settings, F.struct("*").alias("row"))
    return scored.filter(~F.col("rejected")).select("row.*")


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> TextCnn:
    """Train the classifier on a sample bounded by the limits in ``settings``."""
    sample = _sample_training_examples(documents, _deduplicate_labels(labels), settings)
    sample_texts = sample["text"].combine_chunks()
    targets = sample["toxic"].to_numpy()
    examples = []
    for batch_slice in texts.slices(sample_texts):
        hashes, word_indices, offsets = hash_words(sample_texts[batch_slice])
        examples += np.split(hashes[word_indices], offsets[1:])[:-1]
    model = TextCnn(examples, targets, settings.network)
    model.train(examples, targets)
    return model


def tune_language_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_label: int
) -> DataFrame:
    """Return ``lang, threshold, n_labelled`` with the threshold that maximizes F1 per language.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``.
    """
    score_bucket = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("doc_id", "lang", score_bucket)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    )
    lang_stats = histogram.groupBy("lang").agg(
        F.collect_list(F.struct("step", "n", "toxic")).alias("steps"),
        F.sum("n").alias("n_labelled"),
        F.sum("toxic").alias("n_toxic"),
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        rejected_buckets = F.filter("steps", lambda bucket: bucket["step"] >= cutoff)
        true_positives, predicted_positives = (
            F.aggregate(
                rejected_buckets[field], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            for field in ("toxic", "n")
        )
        f1 = 2 * true_positives / (predicted_positives + F.col("n_toxic"))
        tiebreaker = -F.abs(cutoff - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
        return F.struct(
            f1.alias("f1"),
            tiebreaker.alias("central"),
            (cutoff / _THRESHOLD_STEPS).alias("at"),
        )

    best = F.array_max(
        F.transform(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    has_enough_labels = (
        F.least(F.col("n_toxic"), F.col("n_labelled") - F.col("n_toxic"))
        >= min_per_label
    )
    return lang_stats.filter(has_enough_labels).select(
        "lang", best["at"].alias("threshold"), "n_labelled"
    )


def _score_documents(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings,
    *passthrough_cols: Column,
) -> DataFrame:
    get_model = texts.share(
        documents.sparkSession, train_classifier(documents, labels, settings)
    )
    score = texts.apply_text_kernel(
        lambda batch: pa.array(get_model().scores(batch)), "double", _valid_utf8_text()
    )
    scored = stage(
        documents.select("doc_id", "lang", score.alias("score"), *passthrough_cols)
    )
    thresholds = stage(tune_language_thresholds(scored, labels, settings.min_per_label))
    with_thresholds = skew_aware_lookup(scored, thresholds, "lang", "n_labelled")
    with_thresholds = with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD})
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def _valid_utf8_text() -> Column:
    """Return the text column with invalid UTF-8 replaced, since it cannot be lowercased."""
    return F.make_valid_utf8(texts.text_or_empty())


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return (
        int_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    matched_labels = labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(
        settings.max_examples
    )
    labelled = documents.select("doc_id", _valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = stage(
        labelled.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"lot": F.xxhash64("text"), "size": F.octet_length("text")})
        .filter(F.col("size") <= settings.max_example_bytes)
    )
    sizes = (
        deduplicated.select("lot", "size")
        .orderBy("lot")
        .limit(settings.max_examples)
        .toArrow()
    )
    within_budget = np.cumsum(sizes["size"].to_numpy()) <= settings.max_example_bytes
    max_hash = int(
        sizes["lot"].to_numpy()[within_budget].max(initial=np.iinfo(np.int64).min)
    )
    return deduplicated.filter(F.col("lot") <= max_hash).toArrow().sort_by("lot")
