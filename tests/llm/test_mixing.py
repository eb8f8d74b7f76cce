"""Tests for temperature mixing: exponent search, token quotas and sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df
from tests.support import rows_of
from touchline.llm import lookups
from touchline.llm.mixing import MixTarget, SourceSizes, plan_mix

SIZES = SourceSizes(np.array([100, 1000, 50_000]), np.array([3, 2, 1]))
TOKENS_PER_SOURCE = np.array([100, 100, 100, 1000, 1000, 50_000])


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "warm", "cold", None], [80, 12, 5, 3], k=3000)
    rows = [
        (n, "x" * rng.randint(1, 99), "en", source) for n, source in enumerate(sources)
    ]
    return make_documents_df(spark, [*rows, (-1, "", "en", "silent")])


def reference_weights(exponent):
    return TOKENS_PER_SOURCE**exponent / (TOKENS_PER_SOURCE**exponent).sum()


def test_bisection_reaches_target_entropy():
    weights = reference_weights(
        SIZES.exponent_for(0.8, max_epochs=1000, budget=SIZES.total)
    )
    assert -(weights * np.log(weights)).sum() / np.log(6) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = reference_weights(
        SIZES.exponent_for(1.0, max_epochs=5, budget=SIZES.total)
    )
    assert max(weights * SIZES.total / TOKENS_PER_SOURCE) == pytest.approx(5)


def test_mix_is_unchanged_when_target_entropy_is_already_met():
    assert SIZES.exponent_for(0.05, max_epochs=5, budget=SIZES.total) == 1


@pytest.mark.parametrize("heavy_keys", [lookups.HEAVY_KEYS, 2])
def test_samples_are_prefixes_of_per_source_permutations(
    skewed, monkeypatch, heavy_keys
):
    monkeypatch.setattr(lookups, "HEAVY_KEYS", heavy_keys)
    mix = plan_mix(skewed, MixTarget(0.9, 10, block_tokens=500), F.col("n_chars"))
    samples = mix.draws().toArrow().to_pandas().fillna({"source": "none"})
    sources = mix.sources.where("tokens > 0").collect()
    assert sum(source.weight for source in sources) == pytest.approx(1)
    assert mix.budget - 4 <= sum(source.quota for source in sources) <= mix.budget
    assert (
        "silent" not in set(samples.source)
        and not samples.duplicated(["doc_id", "epoch"]).any()
    )
    for source in sources:
        source_samples = samples[samples.source == (source.source or "none")]
        assert source.quota - 99 < source_samples.n_tokens.sum() <= source.quota
        assert (
            source_samples.epoch < source.whole_passes
        ).sum() == source.whole_passes * source.n_docs
        assert source_samples.epoch.max() <= source.whole_passes
        assert source_samples.position.mean() == pytest.approx(0.5, abs=0.12)

    cold = samples[samples.source == "cold"]
    first_epoch, last_epoch = (
        cold[cold.epoch == epoch] for epoch in (0, cold.epoch.max())
    )
    block_counts = last_epoch.block.value_counts()
    assert (
        (block_counts != first_epoch.block.value_counts()[block_counts.index]).sum()
        <= 1
        < len(block_counts)
    )
    block_orders = [
        cold[cold.epoch == epoch].sort_values("position").block.tolist()
        for epoch in (0, 1)
    ]
    assert block_orders[0] != block_orders[1]
    assert Counter(row.doc_id for row in mix.rows().collect()) == Counter(
        samples.doc_id
    )


def test_mix_depends_on_seed_but_not_on_partitioning(skewed):
    def sample_doc_ids(df, seed):
        target = MixTarget(budget=20_000, block_tokens=500, seed=seed)
        return rows_of(plan_mix(df, target, F.col("n_chars")).rows(), "doc_id")

    assert (
        sample_doc_ids(skewed, 0)
        == sample_doc_ids(skewed.repartition(7), 0)
        != sample_doc_ids(skewed, 1)
    )


def test_budget_is_capped_by_max_epochs(spark):
    df = make_documents_df(spark, [(1, "aa", "en", "a"), (2, "b" * 7, "en", "b")])
    mix = plan_mix(df, MixTarget(max_epochs=2, budget=1000), F.col("n_chars"))
    assert mix.budget == 18 and rows_of(mix.rows(), "doc_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    proportional_df = plan_mix(odd_documents, MixTarget(entropy=0)).rows()
    assert proportional_df.columns == odd_documents.columns and rows_of(
        proportional_df
    ) == rows_of(odd_documents)
    copy_counts = Counter(
        row.doc_id for row in plan_mix(odd_documents).rows().collect()
    )
    assert (
        copy_counts[None] > 1
        and copy_counts[8] % 2 == 0
        and max(copy_counts.values()) <= 4
    )
    assert plan_mix(no_documents).draws().isEmpty()
