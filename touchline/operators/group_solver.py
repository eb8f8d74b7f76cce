"""Run an iterative algorithm over independent groups with highly skewed sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.components import connected_components
from touchline.operators.hot_keys import split_by_key_size
from touchline.sources.scratch import truncate_lineage, keeps_only_result, stage

# Maximum number of rows per group that a single task holds in memory.
MAX_LOCAL_ROWS = 500_000

_ROWS_PER_BATCH = 10_000


def solve_by_group(
    df: DataFrame,
    group_col: str,
    local_solver: Callable[[list[tuple]], Iterable[tuple]],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    max_local_rows: int = MAX_LOCAL_ROWS,
    ends: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Solve each small group within a single task, and all large groups together as Spark jobs.

    Nearly all groups are tiny, and a task solves them in one pass regardless of how many iterations
    they need. If ``ends`` gives each row's edge endpoints, large groups are first split into
    connected components, so only oversized components go to ``distributed_solver``. Both solvers
    receive all columns except ``group_col`` and return rows matching ``schema``.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = (
            [row[1:] for row in members]
            for _, members in groupby(records, itemgetter(0))
        )
        for chunk in batched(
            (row for group in groups for row in local_solver(group)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    # Groups whose hashes collide are solved together, which does not affect the result.
    value_cols = [name for name in df.columns if name != group_col]
    df = truncate_lineage(
        df.select(F.xxhash64(group_col).alias(group_col), *value_cols)
    )
    small_df, large_df = split_by_key_size(df, group_col, max_local_rows)
    if large_df is not None and ends:
        small_components, large_df = split_by_key_size(
            _regroup_by_component(large_df, group_col, ends), group_col, max_local_rows
        )
        small_df = small_df.unionByName(small_components)
    local_results = (
        small_df.repartition(group_col)
        .sortWithinPartitions(group_col)
        .mapInArrow(solve_partition, result_schema)
    )
    if large_df is None:
        return local_results
    return local_results.unionByName(
        keeps_only_result(distributed_solver)(stage(large_df.drop(group_col)))
    )


def _regroup_by_component(
    df: DataFrame, group_col: str, ends: tuple[Column, Column]
) -> DataFrame:
    src, dst = (
        F.xxhash64(group_col, F.lit(side), endpoint)
        for side, endpoint in enumerate(ends)
    )
    components = connected_components(df.select(src, dst))
    labelled_df = df.withColumn("node", src).join(components, "node", "left")
    return stage(
        labelled_df.withColumn(group_col, F.coalesce("component", "node")).select(
            df.columns
        )
    )
