"""Parquet state tables for incremental jobs, with atomic commits across tables.

A table is a list of *parts*, plain Parquet folders that are merged on read. A transaction writes
only its own rows, once, as a new part, and then commits a manifest with the updated part lists.
Parts of similar size are periodically compacted, which keeps the part count low and rewrites each
row only a logarithmic number of times. A job deletes only the obsolete parts that it wrote itself;
those from earlier runs are left in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.hot_keys import get_latest_records
from touchline.operators.sieve import CAUGHT, PASSED, split_possible_duplicates
from touchline.sources import files
from touchline.sources.warehouse import one_file_per_task

PARTS_PER_MERGE = 8

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class AppendTable:
    """An append-only table. Its partition and sort columns let readers skip files."""

    split_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def combine(self, parts: list[DataFrame]) -> DataFrame:
        """Combine ``parts``, ordered oldest first, into the table's rows."""
        return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class AggregateTable(AppendTable):
    """A table with one row per ``key``, aggregating ``sums`` and ``maxima`` over all added rows."""

    key: Sequence[str]
    sums: Sequence[str]
    maxima: Sequence[str] = ()

    def combine(self, parts: list[DataFrame]) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.sums]
        maxima = [F.max(name).alias(name) for name in self.maxima]
        return super().combine(parts).groupBy(*self.key).agg(*sums, *maxima)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table that keeps the highest ``version`` per ``key``, breaking ties by the latest write."""

    key: Sequence[str]
    version: Sequence[str] = ()

    def combine(self, parts: list[DataFrame]) -> DataFrame:
        indexed_parts = [
            df.withColumn("part", F.lit(index)) for index, df in enumerate(parts)
        ]
        # Most keys appear in only one part, so their rows can skip the shuffle.
        possible_duplicates, unique_df = split_possible_duplicates(
            super().combine(indexed_parts), self.key
        )
        key_window = Window.partitionBy(*self.key)
        is_latest = (
            F.row_number().over(
                key_window.orderBy(F.struct(*self.version, "part").desc())
            )
            == 1
        )
        is_unchanged = F.max("part").over(key_window) == 0
        latest_df = (
            possible_duplicates.withColumn("wins", is_latest | is_unchanged)
            .filter("wins")
            .drop("wins")
        )
        return unique_df.unionByName(latest_df).drop("part")


def null_safe_filter_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the key columns."""
    other_keys = other_df.select([F.col(name).alias(f"other_{name}") for name in key])
    return rows.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in key],
        how,
    )


class StoredState:
    """A single-writer store for the named ``tables`` under ``folder`` and the job's progress."""

    def __init__(self, spark: SparkSession, folder: str, **tables: AppendTable):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._draft: dict | None = None
        self._written = {
            name: files.ManagedFolders(spark, f"{folder}/{name}") for name in tables
        }

    @property
    def progress(self) -> dict:
        """The job's input progress metadata. Entries can be set within a transaction."""
        return self._record()["progress"]

    def includes(self, batch: int) -> bool:
        """Return whether this ``batch`` number, or a later one, is recorded in the progress."""
        return self.progress.get("batch", -1) >= batch

    def exists(self, name: str) -> bool:
        """Return whether the table has been written to."""
        return name in self._record()["tables"]

    def read(
        self,
        name: str,
        key_filter: Step = lambda rows: rows,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return a table snapshot, which stays readable until the transaction after next begins.

        ``key_filter`` selects keys and is applied to each part before the parts are combined. If
        the table does not exist yet, return an empty DataFrame with the columns of ``like``, or
        raise ``FileNotFoundError`` if ``like`` is not given.
        """
        table = self._record()["tables"].get(name)
        if table:
            return self._combined(name, table["parts"], table["schema"], key_filter)
        if like is None:
            raise FileNotFoundError(f"nothing has been added to {self.folder}/{name}")
        return self.spark.range(0).select(
            [F.lit(None).cast(t).alias(n) for n, t in like.dtypes]
        )

    def unused_folders(self) -> list[str]:
        """List compacted, replaced and uncommitted parts. Call only between transactions."""
        manifest, unused = self._record(), []
        for name, part_folders in self._written.items():
            unused += files.list_subfolders_excluding(
                self.spark, part_folders.parent, _get_part_names(manifest, name)
            )
        return unused

    @contextmanager
    def change(self, afresh: bool = False, **progress) -> Iterator[None]:
        """Open a transaction that commits all writes on exit, or none if the block fails.

        With ``afresh``, the writes replace all existing state.
        """
        manifest = self._record()
        for name, part_folders in self._written.items():
            part_folders.remove_all_but(_get_part_names(manifest, name))
        self._draft = {"tables": {}, "progress": {}} if afresh else manifest
        self._draft["progress"] |= progress
        self._draft["version"] = manifest["version"] + 1
        try:
            yield
            files.write_record(self.spark, self.folder, **self._draft)
        finally:
            self._draft = None

    def add(self, name: str, rows: DataFrame, replace: bool = False) -> DataFrame:
        """Add rows, at most one per key, within a transaction and return them as stored."""
        schema = self._open(name, rows, replace)
        return self._append(name, self._write(name, rows.to(schema)))

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``add``, but for an ``UpsertTable`` and rows that may contain duplicate keys.

        A single pass writes unique keys directly to the new part and stages possible duplicates.
        Only the staged rows are read again, and the latest row per key is appended to the part.
        """
        table_spec = self.tables[name]
        part_folders = self._written[name]
        folder = part_folders.new(self._draft["version"])
        path = f"{part_folders.parent}/{folder}"
        possible_duplicates, _ = split_possible_duplicates(
            rows.to(self._open(name, rows)), table_spec.key, into=path
        )
        latest_df = get_latest_records(
            possible_duplicates, table_spec.key, table_spec.version
        )
        with one_file_per_task(rows.sparkSession):
            latest_df.write.mode("append").parquet(f"{path}/{PASSED}")
        part_folders.remove_within(folder, CAUGHT)
        size = files.size(self.spark, f"{path}/{PASSED}")
        return self._append(name, (f"{folder}/{PASSED}", size))

    def _open(self, name: str, rows: DataFrame, replace: bool = False) -> StructType:
        """Register a table in the draft manifest and return its schema, taken from ``rows`` if new."""
        empty_table = {"parts": [], "schema": rows.schema.toNullable().jsonValue()}
        table = empty_table if replace else self._draft["tables"].get(name, empty_table)
        self._draft["tables"][name] = table
        return StructType.fromJson(table["schema"])

    def _append(self, name: str, new_part: tuple[str, int]) -> DataFrame:
        """Register a written part, compact the table if needed, and return the new part's rows."""
        table = self._draft["tables"][name]
        parts, schema = table["parts"], table["schema"]
        parts.append(new_part)
        sizes = [size for _, size in parts]
        compaction_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if (
            len(parts) - (start := next(compaction_starts, len(parts)))
            >= PARTS_PER_MERGE
        ):
            parts[start:] = [
                self._write(name, self._combined(name, parts[start:], schema))
            ]
        return self._combined(name, [new_part], schema)

    def _record(self) -> dict:
        empty_manifest = {"version": -1, "tables": {}, "progress": {}}
        return (
            self._draft
            or files.read_latest_record(self.spark, self.folder)
            or empty_manifest
        )

    def _write(self, name: str, rows: DataFrame) -> tuple[str, int]:
        """Write a new part and return its name and size in bytes."""
        part = self._written[name].new(self._draft["version"])
        table_spec = self.tables[name]
        path = f"{self.folder}/{name}/{part}"
        if sort_cols := [*table_spec.split_by, *table_spec.sort_by]:
            rows = rows.hint("rebalance", sort_cols[0]).sortWithinPartitions(sort_cols)
        rows.write.partitionBy(list(table_spec.split_by)).parquet(path)
        return part, files.size(self.spark, path)

    def _combined(
        self, name: str, parts: list, schema: dict, key_filter: Step = lambda rows: rows
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        part_dfs = [
            key_filter(reader.parquet(f"{self.folder}/{name}/{part}"))
            for part, _ in parts
        ]
        return (
            part_dfs[0] if len(part_dfs) == 1 else self.tables[name].combine(part_dfs)
        )


def _get_part_names(record: dict, name: str) -> list[str]:
    return [
        part.partition("/")[0]
        for part, _ in record["tables"].get(name, {}).get("parts", ())
    ]
