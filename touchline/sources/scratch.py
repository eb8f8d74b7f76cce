"""Intermediate results, materialized on shared storage so that they survive executor loss.

All data is written under the directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch storage."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``truncate_lineage``, but as a Parquet staging table.

    This allows column pruning and gives the optimizer accurate size statistics. Iterative jobs
    need those: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    return _stage_to_parquet(df, _cleanup_stack.get())


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete the tables that ``stage`` creates in this block on exit. No result may depend on them.

    A long-running job would otherwise accumulate staging tables with every batch.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to stage its result and delete its intermediate staging tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_stack = _cleanup_stack.get()
        with temporary_staging():
            return _stage_to_parquet(job(*args, **kwargs), outer_stack)

    return wrapper


def _stage_to_parquet(df: DataFrame, cleanup_stack: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    df.write.parquet(staging_dir)
    if cleanup_stack:
        fs, path = files.resolve_hadoop_path(spark, staging_dir)
        cleanup_stack.callback(fs.delete, path, True)
    return spark.read.schema(df.schema).parquet(staging_dir)
