"""Approximate nearest neighbour search on player ratings, avoiding an all-pairs comparison.

K-means partitions the players into cells, as in an inverted file (IVF) index, and the number of
cells grows with the roster. Each player is queried against as many of its nearest cells as are
needed to reach the target recall, measured against an exact search. Cells with many members or many
queries are split into tiles of bounded size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.hot_keys import (
    top_n_per_group,
    repartition_evenly,
    get_partition_count,
)
from touchline.sources.schemas import RATING_COLUMNS
from touchline.sources.scratch import keeps_only_result, stage
from touchline.sources.tables import create_literal_df

log = logging.getLogger(__name__)

ROWS_PER_CELL = 1024

_NUM_PROBES = 400
_TILE_CELLS = 4
_SCORES_PER_BATCH = 1 << 21
_PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def build_rating_vectors(roster: DataFrame) -> DataFrame:
    """Return ``(id, ratings)`` for the players who have all 34 ratings."""
    return roster.dropna(subset=list(RATING_COLUMNS)).select(
        "id", F.array(*RATING_COLUMNS).alias("ratings")
    )


@keeps_only_result
def similar_players(
    roster: DataFrame,
    neighbours: int = 5,
    recall: float = 0.95,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return each fully rated player's nearest neighbours with their exact Euclidean ``distance``.

    At least a ``recall`` fraction of the rows are true nearest neighbours, as measured on two
    disjoint samples of players. When many players have identical ratings, only the first few are
    searched, and these serve as the neighbours of the remaining duplicates.
    """
    all_points = build_rating_vectors(roster)
    points = stage(top_n_per_group(all_points, ["ratings"], ["id"], neighbours + 1))
    size = points.count()
    k = min(neighbours, size - 1)
    if k < 1:
        return create_literal_df(points.sparkSession, [], f"{_PAIR_SCHEMA}, place int")

    index = _CellIndex(points, size, max(cell_rows, isqrt(size)))
    nearest = _keep_k_nearest(index.search(index.visits_for(recall, k), k), k)
    representatives = points.filter(F.col("place") <= k).withColumnRenamed(
        "id", "neighbour_id"
    )
    duplicate_pairs = all_points.join(points, "id", "anti").join(
        representatives, "ratings"
    )
    return nearest.unionByName(
        duplicate_pairs.withColumn("distance", F.lit(0.0)).drop("ratings")
    )


class _CellIndex:
    """IVF index that assigns each of n points to a k-means ``cell``, using at most ~sqrt(n) cells."""

    def __init__(self, points: DataFrame, size: int, cell_rows: int):
        self.size = size
        self.tile_rows = _TILE_CELLS * cell_rows
        kmeans = KMeans(
            k=max(size // cell_rows, 2), initMode="random", maxIter=5, seed=0
        )
        vectors = points.select(array_to_vector(F.col("ratings")).alias("features"))
        self.centres = np.array(kmeans.fit(vectors).clusterCenters())
        self.members = stage(self._routed(points, 1, 0, np.ones(len(self.centres))))
        cell_counts = self.members.groupBy("cell").count().toArrow()
        self.sizes = np.bincount(
            cell_counts["cell"], cell_counts["count"], len(self.centres)
        )

    def visits_for(self, recall: float, k: int) -> int:
        """Return the minimum number of cells to search to reach ``recall`` on both samples."""
        sample_bucket = F.pmod(
            F.xxhash64("id"), F.lit(max(self.size // _NUM_PROBES, 2))
        )
        queries = (
            self.members.withColumn("sample", sample_bucket)
            .filter("sample < 2")
            .toArrow()
            .sort_by("id")
        )
        ids, vectors = _to_numpy(queries)

        def exact_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_locally(ids, vectors, *_to_numpy(batch), k)

        ground_truth = _keep_k_nearest(
            self.members.mapInArrow(exact_search, _PAIR_SCHEMA), k
        )
        neighbour_cells = self.members.select(F.col("id").alias("neighbour_id"), "cell")
        ground_truth = neighbour_cells.join(
            F.broadcast(ground_truth), "neighbour_id"
        ).toArrow()
        query_idx = np.searchsorted(ids, ground_truth["id"])
        cell_ranks = (
            _compute_distance_scores(vectors, self.centres)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )
        cells_needed = cell_ranks[query_idx, ground_truth["cell"]] + 1
        sample = queries["sample"].to_numpy()[query_idx]
        quantiles = [
            np.quantile(cells_needed[sample == n], recall, method="higher")
            for n in set(sample)
        ]
        cells_per_query = int(max(quantiles, default=len(self.centres)))
        log.info(
            "visiting %d of %d cells for each player",
            cells_per_query,
            len(self.centres),
        )
        return cells_per_query

    def search(self, cells_per_query: int, k: int) -> DataFrame:
        """Return each point's nearest neighbours within each tile of the cells searched for it."""
        queries = stage(
            self._routed(
                repartition_evenly(self.members), cells_per_query, k + 1, self.sizes
            )
        )
        num_slices = F.get(
            F.lit(np.ceil(self.sizes / self.tile_rows).astype(int)), "cell"
        )
        num_lanes = F.ceil(F.count("*") / self.tile_rows).alias("lanes")
        tiling = F.broadcast(
            queries.groupBy("cell").agg(num_lanes).withColumn("slices", num_slices)
        )
        tile_key = ["cell", "slice", "lane"]
        num_partitions = get_partition_count(queries)

        def group_by_tile(df: DataFrame, salt_col: str, explode_col: str):
            salted_df = df.join(tiling, "cell").select(
                "id",
                "ratings",
                "cell",
                _hash_bucket(salt_col),
                _explode_buckets(explode_col),
            )
            return salted_df.repartition(num_partitions, *tile_key).groupBy(tile_key)

        def search_tile(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
            batches = list(
                _find_nearest_locally(
                    *_to_numpy(query_table), *_to_numpy(member_table), k
                )
            )
            return pa.Table.from_batches(batches) if batches else pa.table({})

        cogrouped = group_by_tile(queries, "lane", "slice").cogroup(
            group_by_tile(self.members, "slice", "lane")
        )
        return cogrouped.applyInArrow(search_tile, _PAIR_SCHEMA)

    def _routed(
        self,
        points: DataFrame,
        cells_per_query: int,
        min_candidates: int,
        cell_sizes: np.ndarray,
    ) -> DataFrame:
        """Replicate each point to its nearest cells, adding more until they hold ``min_candidates``."""
        broadcast_cells = points.sparkSession.sparkContext.broadcast(
            (self.centres, cell_sizes)
        )

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres, cell_sizes = broadcast_cells.value
            chunk_size = ceil(_SCORES_PER_BATCH / len(centres))
            chunks = (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            )
            for chunk in chunks:
                cell_order = _compute_distance_scores(
                    _to_numpy(chunk)[1], centres
                ).argsort(axis=1, kind="stable")
                counts = cell_sizes[cell_order]
                is_selected = (np.arange(len(centres)) < cells_per_query) | (
                    counts.cumsum(axis=1) - counts < min_candidates
                )
                row_idx, rank = np.nonzero(is_selected & (counts > 0))
                yield chunk.take(row_idx).append_column(
                    "cell", pa.array(cell_order[row_idx, rank], pa.int32())
                )

        output_schema = "id bigint, ratings array<int>, cell int"
        return points.select("id", "ratings").mapInArrow(assign_cells, output_schema)


def _hash_bucket(name: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(name)), f"{name}s").alias(name)


def _explode_buckets(name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name)


def _compute_distance_scores(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return squared distances offset by a per-row constant, which preserves their ranking."""
    return vectors @ (-2 * candidates.T) + np.einsum("ij,ij->i", candidates, candidates)


def _find_nearest_locally(
    ids: np.ndarray,
    vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield at least the ``k`` nearest candidates for each vector, excluding self-matches."""
    if not (top_n := min(k + 1, len(candidate_ids))):
        return
    chunk_size = ceil(_SCORES_PER_BATCH / len(candidate_ids))
    for start in range(0, len(ids), chunk_size):
        scores = _compute_distance_scores(
            vectors[start : start + chunk_size], candidates
        )
        candidate_idx = np.argpartition(scores, top_n - 1, axis=1)[:, :top_n].ravel()
        query_idx = start + np.repeat(np.arange(len(scores)), top_n)
        distances = np.linalg.norm(
            vectors[query_idx] - candidates[candidate_idx], axis=1
        )
        pairs = pa.record_batch(
            {
                "id": ids[query_idx],
                "neighbour_id": candidate_ids[candidate_idx],
                "distance": distances,
            }
        )
        yield pairs.filter(ids[query_idx] != candidate_ids[candidate_idx])


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["id"], ["distance", "neighbour_id"], k)


def _to_numpy(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ratings = pc.list_flatten(table["ratings"]).to_numpy()
    return table["id"].to_numpy(), ratings.reshape(
        len(table), len(RATING_COLUMNS)
    ).astype(np.float64)
