"""Approximate nearest neighbours by cosine similarity, using a best-bin-first k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A search first
computes exact neighbours for a sample of queries by brute force, then increases the number of
leaves to visit until the target recall is reached. Each query is then routed to the blocks that
contain its leaves. Blocks with many vectors or many queries are split into tiles, which bounds both
per task. Duplicate vectors have equal scores, so only as many copies as could be returned are
scored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.kmeans_tree import KMeansTree
from touchline.llm.texts import share
from touchline.operators.hot_keys import top_n_per_group, repartition_evenly
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_SEARCH_GROWTH_FACTOR = 1.1
_SCORE_BLOCK_SIZE = 1 << 16
# Matrix product rounding varies by position, so scores this close to the cutoff are rescored too.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TreeSettings:
    """Configuration for the k-means tree index.

    The tree is fitted on a sample of vectors, selected by id hash, with up to ``sample_values``
    components in total. It targets ``leaf_size`` vectors per leaf, but no fewer than
    ``min_sampled`` sampled vectors. Leaves are grouped into blocks of about ``block_rows`` vectors.
    """

    branching: int = 32
    leaf_size: int = 64
    min_sampled: int = 8
    sample_values: int = 1 << 23
    block_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit and the resulting recall, measured against brute force."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id.
    ``score`` is the exact cosine similarity in double precision, with ties broken by smaller id.
    ``leaf_visits`` and ``measured_recall`` report the calibration results.

    Rows with a null id are ignored, as are vectors that are null, are all zeros, contain a null or
    non-finite component, or differ from the most common dimension. Rows that share an id are
    deduplicated by keeping the maximum embedding. A query with fewer than ``k`` candidates returns
    all of them.
    """
    index = VectorIndex(vectors, settings)
    valid_queries = stage(
        _get_valid_vectors(queries).filter(F.size("embedding") == index.dimensions)
    )
    calibration = index.calibrate(valid_queries, k, recall)
    log.info("visiting %s of %s leaves", calibration, index.tree.n_leaves)
    return index.search(valid_queries, k, calibration.visits).withColumns(
        {
            "leaf_visits": F.lit(calibration.visits),
            "measured_recall": F.lit(calibration.recall),
        }
    )


class VectorIndex:
    """A k-means tree and the ``leaf`` assignment of every valid vector.

    Queries must be valid vectors with the same dimension as the index.
    """

    def __init__(self, vectors: DataFrame, settings: TreeSettings = TreeSettings()):
        self.settings = settings
        self.spark = vectors.sparkSession
        valid_vectors = stage(_get_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("size")
        ).count()
        self.dimensions, n_rows = dimension_counts.orderBy(
            F.desc("count"), "size"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(F.size("embedding") == self.dimensions)

        sample = _sample_by_hash(
            valid_vectors, n_rows, max(settings.sample_values // self.dimensions, 1)
        )
        points = (
            _l2_normalize(_to_matrix(sample["embedding"]))
            if sample.num_rows
            else np.ones((1, 1))
        )
        leaf_size = max(
            settings.min_sampled, settings.leaf_size * len(points) // max(n_rows, 1)
        )
        self.tree = KMeansTree(
            points.astype("f4"), settings.branching, leaf_size, settings.seed
        )
        get_tree = share(self.spark, self.tree)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(get_tree().leaves_of(_l2_normalize(_to_matrix(embeddings))))

        self.rows = stage(
            valid_vectors.withColumn(
                "leaf", F.arrow_udf(assign_leaves, "int")("embedding")
            )
        )

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate rows that could appear in any query's top ``k``.

        Keeps the ``k + 1`` smallest ids per distinct vector, since ties are broken by smaller id
        and at most one can be the query's own id. This avoids all-pairs comparisons within large
        groups of duplicates.
        """
        return top_n_per_group(self.rows, ["embedding"], ["vec_id"], k + 1).drop(
            "place"
        )

    def exact_neighbours(self, query_sample: pa.Table, k: int) -> DataFrame:
        """Compute exact neighbours for a bounded table of queries in one scan of all vectors."""
        get_queries = share(self.spark, _VectorBatch.of(query_sample))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                neighbours = _brute_force_knn(
                    get_queries(), _VectorBatch.of(batch), batch["leaf"].to_numpy(), k
                )
                yield from neighbours.to_batches()

        return _rank_neighbours(self.rows.mapInArrow(scan, _NEIGHBOURS_SCHEMA), k)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_probes: int = 500
    ) -> Calibration:
        """Increase the number of leaf visits until a sample of queries reaches ``recall``."""
        query_sample = _sample_by_hash(queries, queries.count(), max_probes, salt=1)
        ground_truth = (
            self.exact_neighbours(query_sample, k).toArrow()
            if query_sample.num_rows
            else query_sample
        )
        if not ground_truth.num_rows:
            return Calibration(self.tree.n_leaves, 1.0)
        query_batch = _VectorBatch.of(query_sample)
        leaf_iterators = dict(
            zip(
                query_batch.ids.tolist(),
                map(self.tree.best_bins_first, query_batch.unit),
            )
        )
        missing = list(
            zip(ground_truth["query_id"].to_pylist(), ground_truth["leaf"].to_pylist())
        )
        visits, measured_recall = 0, 0.0
        while missing and measured_recall < recall:
            extra_visits = max(ceil(visits * _SEARCH_GROWTH_FACTOR) - visits, 1)
            visited = {
                query_id: set(islice(leaf_iterators[query_id], extra_visits))
                for query_id in dict(missing)
            }
            missing = [
                (query_id, leaf)
                for query_id, leaf in missing
                if leaf not in visited[query_id]
            ]
            visits = visits + extra_visits
            measured_recall = 1 - len(missing) / ground_truth.num_rows
        return Calibration(min(visits, self.tree.n_leaves), measured_recall)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Search each query's first ``visits`` leaves, continuing if it has too few candidates."""
        tile_size = 2 * self.settings.block_rows
        candidates = stage(self.contenders(k))
        leaf_sizes = self._leaf_sizes(candidates)
        block_ids = (np.cumsum(leaf_sizes) - leaf_sizes) // self.settings.block_rows
        block_ids = np.unique(block_ids, return_inverse=True)[1]
        routes = stage(self._routes(queries, k, visits, leaf_sizes, block_ids))
        slice_counts = np.ceil(np.bincount(block_ids, leaf_sizes) / tile_size).astype(
            int
        )[block_ids]
        leaf_blocks = create_literal_df(
            self.spark,
            zip(range(len(block_ids)), block_ids.tolist(), slice_counts.tolist()),
            "leaf int, block long, n_slices long",
        )
        # Safe to broadcast: these have one row per node or block, both bounded by the sample size.
        query_bucket_counts = routes.groupBy("block").agg(
            F.ceil(F.count("*") / tile_size).alias("n_lanes")
        )
        leaf_tiling = leaf_blocks.join(query_bucket_counts, "block")
        block_tiling = stage(leaf_tiling.drop("leaf").distinct())
        vector_rows = candidates.join(F.broadcast(stage(leaf_tiling)), "leaf")
        query_rows = routes.join(F.broadcast(block_tiling), "block")
        vector_rows = vector_rows.select(
            "*", _hash_bucket("n_slices", "slice"), _explode_buckets("n_lanes", "lane")
        )
        query_rows = query_rows.select(
            "*", _hash_bucket("n_lanes", "lane"), _explode_buckets("n_slices", "slice")
        )

        def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
            return _search_tile(query_rows, vector_rows, k)

        tile_key = ["block", "slice", "lane"]
        neighbours = (
            query_rows.groupBy(tile_key)
            .cogroup(vector_rows.groupBy(tile_key))
            .applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)
        )
        return _rank_neighbours(neighbours, k).drop("leaf")

    def _leaf_sizes(self, rows: DataFrame) -> np.ndarray:
        """Count rows per leaf, indexed by node id. The sample size bounds the number of leaves."""
        leaf_counts = rows.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(self.tree.children), np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return sizes

    def _routes(
        self,
        queries: DataFrame,
        k: int,
        visits: int,
        leaf_sizes: np.ndarray,
        block_ids: np.ndarray,
    ) -> DataFrame:
        """Return one row per query and block, listing the leaves to search in that block."""
        get_routing_data = share(
            self.spark, (self.tree, leaf_sizes.tolist(), block_ids.tolist())
        )

        def route_query(query: np.ndarray) -> list[tuple]:
            tree, size_by_leaf, block_by_leaf = get_routing_data()
            leaves_by_block, n_candidates = {}, 0
            for n_visited, leaf in enumerate(tree.best_bins_first(query)):
                if n_visited >= visits and n_candidates > k:
                    break
                if size_by_leaf[leaf]:
                    leaves_by_block.setdefault(block_by_leaf[leaf], []).append(leaf)
                    n_candidates += size_by_leaf[leaf]
            return list(leaves_by_block.items())

        def route_batch(embeddings: pa.Array) -> pa.Array:
            route_type = pa.list_(
                pa.struct([("block", pa.int64()), ("leaves", pa.list_(pa.int32()))])
            )
            unit_vectors = _l2_normalize(_to_matrix(embeddings))
            return pa.concat_arrays(
                [pa.array([route_query(query)], route_type) for query in unit_vectors]
            )

        route_udf = F.arrow_udf(
            route_batch, "array<struct<block: long, leaves: array<int>>>"
        )
        # Prevent the optimizer from evaluating the UDF a second time to filter out empty routes.
        route_udf = route_udf.asNondeterministic()
        query_rows = repartition_evenly(queries.select("vec_id", "embedding"))
        routed = query_rows.withColumn("stops", route_udf("embedding"))
        return routed.select("vec_id", "embedding", F.inline("stops"))


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> _VectorBatch:
        values = _to_matrix(rows["embedding"])
        return cls(
            rows["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    @property
    def unit(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def __getitem__(self, rows) -> _VectorBatch:
        return _VectorBatch(self.ids[rows], self.values[rows], self.norms[rows])


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_rows = vectors.filter(
        F.col("vec_id").isNotNull() & (F.abs(F.log(squared_norm)) < float("inf"))
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _sample_by_hash(
    rows: DataFrame, n_rows: int, limit: int, salt: int = 0
) -> pa.Table:
    """Collect the ``limit`` rows with the lowest id hash, prefiltering to keep the sort small."""
    uniform_hash = F.xxhash64(F.lit(salt), "vec_id") / 2.0**64 + 0.5
    prefiltered = rows.filter(uniform_hash <= (1.1 * limit + 100) / max(n_rows, 1))
    return (
        prefiltered.orderBy(uniform_hash, "vec_id")
        .limit(limit)
        .toArrow()
        .sort_by("vec_id")
    )


def _hash_bucket(count_col: str, output_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count_col).alias(output_col)


def _explode_buckets(count_col: str, output_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1)).alias(output_col)


def _rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(neighbours, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "leaf"
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_tile(query_rows: pa.Table, vector_rows: pa.Table, k: int) -> pa.Table:
    results = [_pairs(*np.zeros((2, 0), np.int64), np.zeros(0), np.zeros(0, np.int32))]
    if query_rows.num_rows and vector_rows.num_rows:
        queries = _VectorBatch.of(query_rows)
        vectors = _VectorBatch.of(vector_rows)
        vector_leaves = vector_rows["leaf"].to_numpy()
        leaf_lists = query_rows["leaves"].combine_chunks()
        query_leaves = leaf_lists.flatten().to_numpy()
        query_indices = leaf_lists.value_parent_indices().to_numpy()
        for leaf in np.intersect1d(query_leaves, vector_leaves):
            in_leaf = vector_leaves == leaf
            results.append(
                _brute_force_knn(
                    queries[query_indices[query_leaves == leaf]],
                    vectors[in_leaf],
                    vector_leaves[in_leaf],
                    k,
                )
            )
    return _top_k_per_query(pa.concat_tables(results), k)


def _brute_force_knn(
    queries: _VectorBatch, vectors: _VectorBatch, leaves: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` nearest ``vectors`` for each query, scoring in batches to bound memory."""
    results, unit_vectors = [], vectors.unit.T
    batch_size = max(_SCORE_BLOCK_SIZE // len(vectors.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = queries[start : start + batch_size]
        not_self = batch.ids[:, None] != vectors.ids
        approx_scores = np.where(not_self, batch.unit @ unit_vectors, -np.inf)
        kth_index = max(len(vectors.ids) - k, 0)
        threshold = np.partition(approx_scores, kth_index, axis=1)[:, kth_index, None]
        rows, columns = np.nonzero(
            not_self & (approx_scores >= threshold - _ROUNDING_TOLERANCE)
        )
        left, right = batch[rows], vectors[columns]
        scores = (left.values * right.values).sum(axis=1) / (left.norms * right.norms)
        results.append(
            _top_k_per_query(_pairs(left.ids, right.ids, scores, leaves[columns]), k)
        )
    return pa.concat_tables(results)


def _pairs(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), names=["query_id", "vec_id", "score", "leaf"])


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    query_ids, vec_ids, scores = (
        pairs[name].to_numpy() for name in ("query_id", "vec_id", "score")
    )
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return pairs.take(order[ranks < k])
