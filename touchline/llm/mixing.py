"""Mix the sources of a corpus using temperature sampling.

A source's weight is its token share raised to an exponent and then normalized: 1 keeps the natural
distribution and 0 weights all sources equally. The exponent is found by bisection. Each source
fills its quota of the token budget with full epochs over its documents plus one partial epoch.
Each epoch uses a different permutation of the source's document blocks. The cutoff of the partial
epoch is stored as one small row per source, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.lookups import skew_aware_lookup
from touchline.llm.tokenizing import token_count
from touchline.sources.scratch import stage

_BISECTION_STEPS = 60
# Find the cutoff in two stages: among 2**16 range buckets of the permutation, then within one.
_LOT_RANGE_SHIFT = 64 - 16


@dataclass(frozen=True)
class MixTarget:
    """Target settings for a corpus mix.

    The mix uses the largest exponent whose weights reach ``entropy``, expressed as a fraction of
    the entropy of uniform weights. The exponent is increased if a source would exceed
    ``max_epochs``; if even the natural distribution would exceed it, the budget is reduced. With
    ``entropy=1``, ``max_epochs`` determines the exponent. ``budget`` is in tokens and defaults to
    the corpus total.
    """

    entropy: float = 0.97
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must be from 0 to 1, max_epochs above 0, budget at least 0"
            )


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` holds each source's ``tokens``, ``weight`` and ``quota``."""

    exponent: float
    budget: int
    sources: DataFrame
    documents: DataFrame
    sizes: DataFrame
    seed: int

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with each input row unchanged and emitted once per draw."""
        rows = self.documents.select(
            *_sampling_key_columns(self.seed), F.struct("*").alias("row")
        )
        return self._drawn(rows).select("row.*")

    def draws(self) -> DataFrame:
        """Return one row per draw: ``doc_id, source, n_tokens, weight, epoch, block, position``.

        ``position`` ranges from 0 to about 1. Ordering by it keeps blocks contiguous and
        interleaves the sources evenly.
        """
        epoch_fraction = _block_rank(F.col("epoch"), self.seed) / 2.0**64 + 0.5
        position = (F.col("epoch") + epoch_fraction) * F.col("tokens") / F.col("quota")
        return self._drawn(self.sizes).select(
            "doc_id",
            "source",
            "n_tokens",
            "weight",
            "epoch",
            _block_column(),
            position.alias("position"),
        )

    def _drawn(self, rows: DataFrame) -> DataFrame:
        with_quotas = skew_aware_lookup(rows, self.sources, "source", "n_docs").filter(
            F.col("quota") > 0
        )
        in_partial_epoch = _last_pass_sort_key(self.seed) < F.col("end")
        n_epochs = F.col("whole_passes") + F.coalesce(
            in_partial_epoch.cast("long"), F.lit(0)
        )
        epochs = F.explode(F.sequence(F.lit(0), n_epochs - 1))
        return with_quotas.filter(n_epochs > 0).withColumn("epoch", epochs)


def plan_mix(
    documents: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> Mix:
    """Plan a deterministic mix of ``documents`` by ``source``.

    ``tokens`` gives each document's size and defaults to the token count of its full text; null or
    negative values count as 0. No source exceeds its quota or falls short by more than one
    document. Null is treated as a separate source, and a source with no tokens is never sampled.
    Rows with the same id, source and text all count, and are sampled together as one document.
    Empty input produces an empty mix.
    """
    tokens = token_count(documents.sparkSession) if tokens is None else tokens
    n_tokens = F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens")
    doc_sizes = stage(
        documents.select("doc_id", *_sampling_key_columns(target.seed), n_tokens)
    )
    source_totals = stage(
        doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")
        )
    )
    # The number of sources is unbounded, but T tokens allow fewer than sqrt(2T) distinct totals.
    histogram = (
        source_totals.filter(F.col("tokens") > 0).groupBy("tokens").count().toArrow()
    )
    source_sizes = SourceSizes(
        *(column.to_numpy() for column in histogram.sort_by("tokens").columns)
    )
    requested_budget = source_sizes.total if target.budget is None else target.budget
    budget = int(min(requested_budget, target.max_epochs * source_sizes.total))
    exponent = source_sizes.exponent_for(target.entropy, target.max_epochs, budget)

    weight = F.when(
        F.col("tokens") > 0, F.pow("tokens", exponent) / source_sizes.norm(exponent)
    )
    quotas = stage(
        source_totals.withColumn("weight", weight.otherwise(0.0))
        .withColumn("quota", F.floor(F.round(F.col("weight") * budget, 3)))
        .withColumn("whole_passes", F.expr("quota div greatest(tokens, 1)"))
        .withColumn("n_blocks", F.floor(F.col("tokens") / target.block_tokens) + 1)
    )
    cutoffs = _find_last_pass_cutoffs(
        skew_aware_lookup(doc_sizes, quotas, "source", "n_docs"), target.seed
    )
    sources = quotas.join(
        cutoffs, F.col("source").eqNullSafe(F.col("ended")), "left"
    ).drop("ended")
    return Mix(exponent, budget, stage(sources), documents, doc_sizes, target.seed)


class SourceSizes:
    """A histogram of source sizes: the distinct token totals and the source count for each."""

    def __init__(self, tokens: np.ndarray, n_sources: np.ndarray):
        self.total = int(tokens @ n_sources)
        self._tokens = tokens.astype(float)
        self._n_sources = n_sources

    def norm(self, exponent: float) -> float:
        """Return the normalizing constant: the sum of ``tokens ** exponent`` over all sources."""
        return float(self._tokens**exponent @ self._n_sources) or 1.0

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights as a fraction of the maximum entropy."""
        weights = self._tokens**exponent / self.norm(exponent)
        return (
            -(weights * np.log(weights))
            @ self._n_sources
            / np.log(self._n_sources.sum())
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the epoch count of the smallest source, which is repeated the most."""
        return budget * self._tokens.min() ** (exponent - 1) / self.norm(exponent)

    def exponent_for(self, entropy: float, max_epochs: float, budget: int) -> float:
        """Return the exponent for the target entropy, increased if needed to meet ``max_epochs``.

        Entropy and epoch count both decrease as the exponent grows, so each bound can be bisected.
        """
        if len(self._tokens) < 2:
            return 1.0
        entropy_bound = _bisect(
            lambda exponent: self.entropy(exponent) >= entropy, safe=0.0, wanted=1.0
        )
        epoch_bound = _bisect(
            lambda exponent: self.most_epochs(exponent, budget) <= max_epochs,
            safe=1.0,
            wanted=0.0,
        )
        return max(entropy_bound, epoch_bound)


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _find_last_pass_cutoffs(with_quotas: DataFrame, seed: int) -> DataFrame:
    """For each source with a partial epoch, return the first over-quota document's sort key."""
    remaining_quota = F.try_mod("quota", "tokens").alias("room")
    rows = with_quotas.select(
        "source", "n_tokens", remaining_quota, _last_pass_sort_key(seed).alias("place")
    )
    range_bucket = F.shiftright("place.block_rank", _LOT_RANGE_SHIFT)
    rows = rows.filter(F.col("room") > 0).withColumn("stretch", range_bucket)
    cutoff_buckets = stage(
        _find_first_overflow(rows, "stretch").withColumnRenamed(
            "stretch", "last_stretch"
        )
    )
    with_cutoff_bucket = skew_aware_lookup(
        rows.drop("room"), cutoff_buckets, "source", "source_rows"
    )
    cutoffs = _find_first_overflow(
        with_cutoff_bucket.filter("stretch = last_stretch"), "place"
    )
    return cutoffs.select(F.col("source").alias("ended"), F.col("place").alias("end"))


def _find_first_overflow(rows: DataFrame, order_col: str) -> DataFrame:
    """Per source, find the first ``order_col`` value whose running token total exceeds ``room``.

    In the result, ``room`` is the quota remaining just before that value.
    """
    totals = rows.groupBy("source", "room", order_col).agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("n_rows")
    )
    source_window = Window.partitionBy("source")
    remaining_quota = (
        F.col("room")
        - F.sum("size").over(source_window.orderBy(order_col))
        + F.col("size")
    )
    source_rows = F.sum("n_rows").over(source_window)
    totals = totals.withColumns({"room": remaining_quota, "source_rows": source_rows})
    return totals.filter("room >= 0 AND room < size").select(
        "source", order_col, "room", "source_rows"
    )


def _sampling_key_columns(seed: int) -> list[Column]:
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return [F.col("source").cast("string").alias("source"), sampling_hash.alias("lot")]


def _block_column() -> Column:
    return F.pmod("lot", "n_blocks").alias("block")


def _block_rank(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "source", epoch, _block_column())


def _last_pass_sort_key(seed: int) -> Column:
    return F.struct(_block_rank(F.col("whole_passes"), seed).alias("block_rank"), "lot")
