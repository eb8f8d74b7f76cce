"""Test wavelet matrices against plain arrays, and the token shard write/read round trip."""

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import edge_case_rows
from tests.support import sort_rows, rows_of
from touchline.llm import jobs
from touchline.llm.token_shards import TokenShards, write_token_shards
from touchline.llm.wavelet_matrix import WaveletMatrix


@pytest.mark.parametrize("length", [1, 63, 512, 513, 5000, 33_000])
@pytest.mark.parametrize("alphabet", [1, 5, 50_257, 200_000])
def test_access_count_and_select(length, alphabet):
    ids = (alphabet ** np.random.default_rng(length).random(length)).astype(
        np.int64
    ) - 1
    matrix = WaveletMatrix(length, *WaveletMatrix.pack(ids))
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = np.array([*ids[:5], ids.max() + 1, -1, 1 << 40])
    start, end = length // 3, length - length // 4
    assert matrix.count(query_ids, start, end).tolist() == [
        sum(ids[start:end] == query_id) for query_id in query_ids
    ]
    for token_id in ids[:5].tolist():
        positions = np.flatnonzero(ids == token_id)
        assert (
            matrix.select(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_bit_planes_and_rank_index_have_low_storage_overhead():
    planes, ranks = WaveletMatrix.pack(np.arange(100_000) % 1000)
    assert len(planes) + len(ranks) < 1.07 * 100_000 * 10 / 8


def test_shard_queries_match_plain_token_stream(
    spark, sample_documents, encode, tmp_path
):
    write_token_shards(
        sample_documents.repartition(5), str(tmp_path / "t"), 2, shard_tokens=40_000
    )
    stream = [
        (doc_id, offset, token_id)
        for doc_id, text in rows_of(sample_documents, "doc_id", "text")
        for offset, token_id in enumerate([*encode(text), 2])
    ]
    n_files = len(list(tmp_path.glob("t/shards/*.parquet")))
    assert n_files == spark.read.parquet(str(tmp_path / "t" / "shards")).count() > 20

    shards = TokenShards(spark, str(tmp_path / "t"))
    comma_occurrences = [
        (position, *token[:2])
        for position, token in enumerate(stream)
        if token[2] == 11
    ]
    assert rows_of(shards.occurrences(11)) == comma_occurrences != []
    assert rows_of(shards.counts([11, 11, 70_000])) == [
        (11, len(comma_occurrences)),
        (70_000, 0),
    ]
    expected_slice = [
        (position, *stream[position]) for position in range(39_000, 90_000)
    ]
    assert rows_of(shards.between(39_000, 90_000)) == expected_slice


def test_sample_corpus_digests_match_reference(
    spark, sample_dir, sample_documents, encode
):
    expected, start = [], 0
    for doc_id, text in rows_of(sample_documents, "doc_id", "text"):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(jobs.token_shard_digests(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, encode, tmp_path
):
    stored_df = write_token_shards(
        odd_documents, str(tmp_path / "odd"), end_id=70_000
    ).documents()
    rows = stored_df.sort("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert actual == [
        (row[0], [*encode(row[1]), 70_000]) for row in sort_rows(edge_case_rows())
    ]
    assert (
        write_token_shards(no_documents, str(tmp_path / "none"), 2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_token_shards(no_documents, str(tmp_path / "odd"), 2)
