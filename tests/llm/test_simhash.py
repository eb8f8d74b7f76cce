"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests import brute_force
from tests.llm.corpora import make_documents_df, edge_case_rows, plain_words
from tests.support import sort_rows, rows_of
from touchline.llm import jobs, simhash
from touchline.llm.bit_slices import (
    to_bit_planes,
    find_component_roots,
    find_lanes_within_radius,
)
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df


def reference_simhash(text):
    words = plain_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    root_by_node = {
        node: min(component)
        for component in brute_force.components(edges)
        for node in component
    }
    return {node: root_by_node.get(node, node) for node in fingerprints}


def make_fingerprint_clusters(seed, centres, size, flips):
    rng = random.Random(seed)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, flips)))
        for centre in [rng.getrandbits(64) for _ in range(centres)]
        for _ in range(size)
    ]


def make_fingerprints_df(spark, fingerprints):
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return stage(
        create_literal_df(
            spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    fingerprints = np.array(
        make_fingerprint_clusters(radius, centres=2, size=64, flips=6), np.uint64
    )
    probes = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], len(fingerprints))
    all_lanes_mask = np.full(len(probes), 2**64 - 1, np.uint64)
    hits, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints), probes, blocks, all_lanes_mask, radius
    )
    expected = np.flatnonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert (hits * 64 + lanes).tolist() == expected.tolist()


def test_components_do_not_cross_bucket_boundaries():
    fingerprints = make_fingerprint_clusters(1, centres=1, size=300, flips=4)
    offsets = [0, 1, 64, 129, 300]
    expected = {}
    for start, end in zip(offsets, offsets[1:]):
        expected |= reference_components(
            {i: fingerprints[i] for i in range(start, end)}, 2
        )
    roots = find_component_roots(
        np.array(fingerprints, np.uint64), np.array(offsets), 2
    )
    assert roots.tolist() == list(expected.values())


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(2, simhash.MAX_BUCKET_SIZE), (2, 20), (3, 60), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_components(spark, radius, max_bucket):
    fingerprints = make_fingerprint_clusters(2, centres=3, size=150, flips=5)
    groups_df = simhash.group_fingerprints(
        make_fingerprints_df(spark, fingerprints), radius, max_bucket
    )
    expected = reference_components(dict(enumerate(fingerprints)), radius)
    assert rows_of(groups_df, "doc_id", "component_id") == list(expected.items())


def test_dense_cluster_buckets_respect_max_size(spark):
    distinct_df = make_fingerprints_df(
        spark, list(set(make_fingerprint_clusters(3, 1, 3000, flips=6)))
    ).toDF("node", "fingerprint")
    for bucketed_df in simhash._build_bounded_buckets(
        distinct_df, parts=3, max_bucket=200
    ):
        assert (
            bucketed_df.groupBy("bucket").count().filter(F.col("count") > 200).isEmpty()
        )


def test_sample_corpus_groups_match_reference(spark, sample_dir, sample_documents):
    fingerprints = {
        row.doc_id: reference_simhash(row.text) for row in sample_documents.collect()
    }
    components = reference_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows_of(jobs.simhash_groups(spark, sample_dir)) == expected
    assert len(set(components.values())) < len(fingerprints)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text, *_ in edge_case_rows()
        if doc_id is not None
    }
    group_rows = simhash.near_duplicate_groups(odd_documents).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64) for row in group_rows
    ) == sorted(fingerprints.items())
    assert {row.doc_id: row.component_id for row in group_rows} == reference_components(
        fingerprints, 2
    )

    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = {row for row in rows_of(odd_documents) if row[0] not in (2, 3, 9)}
    assert rows_of(deduplicated_df) == sort_rows(expected)
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_duplicate_ids_keep_the_fingerprinted_text(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b c"), (1, "d e f"), (2, "a b c"), (3, "d e f")]
    )
    assert rows_of(simhash.drop_near_duplicates(documents_df), "text") == [
        ("a b c",),
        ("d e f",),
    ]
