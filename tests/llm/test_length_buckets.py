"""Test bucket limits against exhaustive search, and that batches contain each token once."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_rows
from tests.support import sort_rows, rows_of
from touchline.llm import length_buckets
from touchline.llm.length_buckets import (
    optimal_bucket_limits,
    pack_by_length,
    padding_report,
)


@pytest.mark.parametrize("n_buckets", [1, 2, 4, 20])
@pytest.mark.parametrize("seed", range(5))
def test_bucket_limits_minimize_padding(seed, n_buckets):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(200, 12, replace=False)) + 1
    counts = rng.integers(1, 99, 12)

    def padded_size(limits):
        return np.array(limits)[np.searchsorted(limits, lengths)] @ counts

    candidates = combinations(lengths[:-1], min(n_buckets, 12) - 1)
    limits = optimal_bucket_limits(lengths, counts, n_buckets)
    assert len(limits) <= n_buckets
    assert padded_size(limits) == min(
        padded_size([*inner_limits, lengths[-1]]) for inner_limits in candidates
    )


def test_batches_are_full_within_budget_and_preserve_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "LANE_SEQUENCES", 16)
    size_expr = "if(id % 3 = 0, 49, pmod(xxhash64(id), 400))"
    input_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", f"{size_expr} AS size"
    )

    def pack(df):
        return pack_by_length(
            df, 128, n_buckets=5, batch_tokens=1000, tokens=F.col("size")
        )

    packed_df = pack(input_df).cache()
    assert rows_of(packed_df) == rows_of(pack(input_df.repartition(7)))
    packed_pdf = packed_df.toArrow().to_pandas()
    span_lengths = (
        packed_pdf.sort_values("token_start").groupby(["doc_id", "copy"]).n_tokens
    )
    assert (span_lengths.cumsum() - packed_pdf.n_tokens).equals(packed_pdf.token_start)
    assert sorted(
        (doc_id, n - 1) for (doc_id, _), n in span_lengths.sum().items()
    ) == rows_of(input_df)

    batches = packed_pdf.groupby("batch_id").agg(
        bucket=("bucket", "max"),
        length=("padded_length", "max"),
        slots=("slot", sorted),
    )
    batch_sizes = batches.slots.map(len)
    assert batches.index.tolist() == list(range(len(batches)))
    assert all(slots == list(range(len(slots))) for slots in batches.slots)
    assert (batch_sizes * batches.length <= 1000).all()
    assert (packed_pdf.n_tokens <= packed_pdf.padded_length).all()
    assert (batch_sizes < 1000 // batches.length).groupby(
        batches.bucket
    ).sum().max() <= 1
    assert (packed_pdf.groupby("batch_id").bucket.nunique() == 1).all()

    report = (
        padding_report(packed_df)
        .agg(F.count("*"), F.sum("batches"), F.sum("padding"))
        .first()
    )
    assert report == (
        5,
        len(batches),
        (packed_pdf.padded_length - packed_pdf.n_tokens).sum(),
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, encode):
    totals_df = (
        pack_by_length(odd_documents)
        .groupBy("doc_id", "copy")
        .sum("n_tokens")
        .drop("copy")
    )
    assert rows_of(totals_df) == sort_rows(
        (row[0], len(encode(row[1])) + 1) for row in edge_case_rows()
    )
    assert pack_by_length(no_documents).isEmpty()
    with pytest.raises(ValueError, match="max_length"):
        pack_by_length(no_documents, max_length=10, batch_tokens=5)
