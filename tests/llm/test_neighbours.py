"""Test k-means tree nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import rows_of
from touchline.llm import jobs
from touchline.llm.kmeans_tree import KMeansTree
from touchline.llm.neighbours import TreeSettings, VectorIndex, nearest_neighbours
from touchline.sources.tables import create_literal_df, read_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(seed, n_vectors):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 24))
    return (
        centres[rng.integers(60, size=n_vectors)] + rng.normal(0, 0.5, (n_vectors, 24))
    ).astype("f4")


def verify_and_compute_recall(neighbours_df, vectors):
    """Assert that ranks and cosine scores are correct, and return recall@5."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    hits = []
    for query_id, neighbours in (
        neighbours_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        assert np.allclose(
            neighbours.score, cosines[neighbours.vec_id], rtol=0, atol=1e-12
        )
        hits.append(neighbours.vec_id.isin(np.argsort(-cosines, kind="stable")[:5]))
    return np.mean(hits)


def test_best_bin_first_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(1, 2000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree(vectors, branching=4, leaf_size=20)
    leaf_ids = tree.leaves_of(vectors)
    assert sorted(tree.best_bins_first(vectors[0])) == sorted(set(leaf_ids.tolist()))
    assert tree.n_leaves >= 100 and np.bincount(leaf_ids).max() <= 30


def test_clustered_vectors_reach_high_recall_with_few_leaf_visits(spark):
    vectors = make_clustered_vectors(2, 6000)
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 5 = 0")
    ).cache()
    assert (
        neighbours_df.count() == 1200 * 5
        and verify_and_compute_recall(neighbours_df, vectors) >= 0.93
    )
    assert (
        neighbours_df.first().leaf_visits < 10
        and neighbours_df.first().measured_recall >= 0.96
    )


def test_duplicate_vectors_are_tiled_and_ties_break_by_id(spark):
    vectors = make_clustered_vectors(3, 900)
    vectors[::3] = vectors[0]
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df, recall=1, settings=TreeSettings(block_rows=40)
    ).cache()
    assert (
        neighbours_df.count() == 900 * 5
        and verify_and_compute_recall(neighbours_df, vectors) >= 0.99
    )
    tied_neighbours = rows_of(neighbours_df.where("query_id = 6"), "rank", "vec_id")
    assert tied_neighbours == list(enumerate([0, 3, 9, 12, 15], 1))


def test_all_duplicates_are_indexed_but_only_top_k_candidates_are_scored(spark):
    vectors = make_clustered_vectors(5, 600)
    vectors[::3] = vectors[0]
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    index = VectorIndex(embeddings_df, TreeSettings(block_rows=8))
    assert index.rows.count() == 600
    assert rows_of(index.contenders(5), "vec_id") == [
        (n,) for n in range(600) if n % 3 or n < 18
    ]
    queries_df = embeddings_df.where("vec_id < 40")
    neighbours_df = index.search(queries_df, 5, index.tree.n_leaves)
    assert rows_of(neighbours_df) == rows_of(
        index.exact_neighbours(queries_df.toArrow(), 5).drop("leaf")
    )


def test_tree_built_from_small_sample_indexes_every_vector(spark):
    vectors = make_clustered_vectors(4, 3000)
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    settings = TreeSettings(sample_values=200 * 24)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.limit(150), settings=settings
    )
    assert verify_and_compute_recall(neighbours_df, vectors) >= 0.95


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = read_table(spark, sample_dir, "embeddings").sort("vec_id").toArrow()
    vectors = np.stack(embeddings["embedding"].to_numpy())
    assert (
        verify_and_compute_recall(jobs.embedding_neighbours(spark, sample_dir), vectors)
        >= 0.9
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 3e38]),
        (2, [0.0, 3e38]),
        (3, [-1e-30, 0.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert rows_of(
        nearest_neighbours(embeddings_df, embeddings_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    ) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 0.0), (2, 2, 3, 0.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, -1.0)],
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 1), (2, 0)])
def test_returns_empty_result_without_candidates_or_queries(
    spark, n_vectors, n_queries
):
    rows = [(1, [1.0]), (2, [2.0])]
    embeddings_df, queries_df = (
        create_literal_df(spark, rows[:n], EMBEDDINGS_SCHEMA)
        for n in (n_vectors, n_queries)
    )
    assert nearest_neighbours(embeddings_df, queries_df).isEmpty()
