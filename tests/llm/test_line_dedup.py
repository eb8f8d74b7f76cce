"""Test cuckoo filters, and check line deduplication against reference SQL and a full rebuild."""

import random
from collections import defaultdict

import numpy as np

from tests.llm.corpora import ascii_lower, make_documents_df, edge_case_rows
from tests.support import assert_matches_sql, sort_rows, rows_of
from touchline.llm import jobs, jobs_sql, line_dedup
from touchline.llm.cuckoo_filter import CuckooFilter
from touchline.llm.line_dedup import (
    LineIndex,
    RepeatRule,
    deduplicate_lines,
    drop_repeated_lines,
)

RULE = RepeatRule(min_chars=6, min_documents=3)


def reference_line_dedup(rows, rule):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            doc_id is None
            or len(doc_ids) < rule.min_documents
            or doc_id == max(doc_ids)
        )

    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text, *_ in rows
    )


def make_boilerplate_rows(seed, doc_ids, kinds):
    rng = random.Random(seed)
    templates = ["line {}", " LINE {}\r", "É {} É É", "é {} é é", "{}", ""]
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(templates).format(rng.randrange(kinds)) for _ in range(40)
            ),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.random.default_rng(1).integers(2**64, size=300_000, dtype=np.uint64)
    retained, deleted, inserted, non_members = np.split(
        hashes, [50_000, 100_000, 160_000]
    )
    cuckoo = CuckooFilter.of(np.concatenate([retained, deleted]))
    cuckoo.delete(deleted)
    assert cuckoo.insert(inserted)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(retained).all() and cuckoo.contains(inserted).all()
    assert cuckoo.contains(np.concatenate([deleted, non_members])).mean() < 3e-4
    cuckoo.delete(np.concatenate([retained, inserted]))
    assert not any(cuckoo.to_bytes())


def test_cuckoo_filter_insert_fails_when_full():
    hashes = np.random.default_rng(2).integers(2**64, size=500, dtype=np.uint64)
    assert not CuckooFilter.of(hashes[:5]).insert(hashes[5:])


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    digests_df = jobs.line_dedup_digests(spark, sample_dir)
    assert_matches_sql(digests_df, jobs_sql.DEDUPLICATED_LINES, sample_dir)
    assert not digests_df.filter("n_dropped > 0").isEmpty()


def test_default_length_and_document_count_thresholds(spark):
    long = "é" * 40
    short = "s" * 39 + "   "
    rare = "r" * 50
    rows = [(n, f"{long}\n{short}\n\t{long} \n" + rare * (n < 4)) for n in range(5)]
    result_df = deduplicate_lines(make_documents_df(spark, [*rows, (5, None)]))
    assert rows_of(result_df, "doc_id", "n_lines", "n_dropped", "text") == [
        *[(n, 4, 2, f"{short}\n{rare}") for n in range(4)],
        (4, 4, 0, rows[4][1]),
        (5, 1, 0, None),
    ]


def test_filters_over_broadcast_limit_use_partitioned_probing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 40)
    rows = make_boilerplate_rows(1, range(40), kinds=150)
    result_df = deduplicate_lines(make_documents_df(spark, rows), RULE)
    assert (
        rows_of(result_df, "doc_id", "text") == reference_line_dedup(rows, RULE) != rows
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    def assert_same_as_rebuild(index, rows):
        result_df = index.deduplicate(make_documents_df(spark, rows))
        assert (
            rows_of(result_df, "doc_id", "text")
            == reference_line_dedup(rows, RULE)
            != rows
        )
        filter_bytes = b"".join(row.packed for row in index.filters.collect())
        n_fingerprints = np.count_nonzero(np.frombuffer(filter_bytes, "u2"))
        assert n_fingerprints == index.counts.filter("n_docs >= 3").count()

    initial_rows = make_boilerplate_rows(2, range(30), kinds=200)
    new_rows = make_boilerplate_rows(3, range(30, 200), kinds=200)
    index = LineIndex.build(make_documents_df(spark, initial_rows), RULE)
    index.insert(make_documents_df(spark, [*new_rows, *initial_rows[:9]])).save(
        str(tmp_path / "index")
    )
    updated_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_same_as_rebuild(updated_index, initial_rows + new_rows)
    assert_same_as_rebuild(
        updated_index.delete(spark.range(30, 999).toDF("doc_id")), initial_rows
    )


def test_index_reshards_when_capacity_is_exceeded(spark, monkeypatch):
    index = LineIndex.build(make_documents_df(spark, []), RULE)
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 2)
    rows = make_boilerplate_rows(4, range(40), kinds=40)
    updated_index = index.insert(make_documents_df(spark, rows))
    assert updated_index.shards > index.shards
    result_df = updated_index.deduplicate(make_documents_df(spark, rows))
    assert rows_of(result_df, "doc_id", "text") == reference_line_dedup(rows, RULE)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rule = RepeatRule(min_documents=2)
    result_df = drop_repeated_lines(odd_documents, rule)
    assert result_df.columns == odd_documents.columns
    reference_rows = reference_line_dedup(edge_case_rows(), rule)
    expected = [
        (doc_id, text, None if text is None else len(text), "mine")
        for doc_id, text in reference_rows
    ]
    assert rows_of(result_df, "doc_id", "text", "n_chars", "keys") == expected
    assert expected.count((8, "", 0, "mine")) == 2
    assert drop_repeated_lines(no_documents).isEmpty()
