"""Named result tables, stored as Parquet under one root and registered in one catalog database."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import Enum
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.sources import files
from touchline.sources.scratch import new_scratch_path

DEFAULT_DATABASE = "touchline"

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


class IfExists(Enum):
    """Save mode to apply when the table already exists."""

    REPLACE = "replace"
    SKIP = "skip"
    REFUSE = "refuse"


class Warehouse:
    """Versioned tables stored under ``<folder>/<name>`` and registered as ``<database>.<name>``.

    Each save writes a new version to its own Parquet directory and then writes a commit record, so
    a failed save leaves the table unchanged. The commit record is the source of truth for what
    exists and what is read; the catalog only mirrors it. An instance deletes only the old versions
    that it wrote itself. Versions from earlier runs are retained and listed by ``unused_folders``.

    Each database maps to one directory. The default is ``touchline``, or a name derived from the
    path if that is taken. ``folder`` defaults to a new directory in scratch storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or new_scratch_path(spark, "tables")
        )
        self.database = database or DEFAULT_DATABASE
        self._registered: set[tuple[str, int]] = set()
        self._written: dict[str, files.ManagedFolders] = {}
        if not (folder or database) or not self._claim(self.database):
            if database:
                raise ValueError(f"the database {database} belongs to another folder")
            self.database = (
                f"{DEFAULT_DATABASE}_{sha256(self.folder.encode()).hexdigest()[:12]}"
            )
            self._claim(self.database)

    def path(self, name: str) -> str:
        """Return the Parquet directory of the table's current version."""
        return self._path(name, self._record(name))

    def unused_folders(self, name: str) -> list[str]:
        """List the table's superseded and uncommitted versions. Do not call during a save."""
        current_subfolders = [self._record(name)["subfolder"]]
        return files.list_subfolders_excluding(
            self.spark, f"{self.folder}/{name}", current_subfolders
        )

    def sql_name(self, name: str) -> str:
        """Return the table's quoted, database-qualified name."""
        return f"`{self.database}`.`{name}`"

    def save(
        self,
        name: str,
        df: DataFrame,
        if_exists: IfExists = IfExists.REPLACE,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> bool:
        """Save ``df`` as the table ``name`` and return whether it was written.

        ``IfExists.REFUSE`` raises ``FileExistsError`` if the table exists. Uncommitted files do not
        count as a table and never block a save. ``label`` is stored in the commit record.
        """
        existing = files.read_latest_record(self.spark, f"{self.folder}/{name}")
        if existing and if_exists is IfExists.REFUSE:
            raise FileExistsError(f"{self.folder} already has a table {name}")
        if existing and if_exists is IfExists.SKIP:
            self._register(name, existing)
            return False
        version_dirs = self._written.setdefault(
            name, files.ManagedFolders(self.spark, f"{self.folder}/{name}")
        )
        version = existing["version"] + 1 if existing else 0
        record = {
            "version": version,
            "subfolder": version_dirs.new(version),
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "label": label,
        }
        df.write.partitionBy(list(partition_by)).parquet(self._path(name, record))
        files.write_record(self.spark, f"{self.folder}/{name}", **record)
        self._register(name, record, is_new=True)
        version_dirs.remove_all_but(
            [commit["subfolder"] for commit in (existing, record) if commit]
        )
        return True

    def read(self, name: str) -> DataFrame:
        """Read a table saved by any session. The DataFrame stays valid through one more save."""
        record = self._record(name)
        self._register(name, record)
        schema = StructType.fromJson(record["schema"])
        df = self.spark.read.schema(schema).parquet(self._path(name, record))
        return df.to(schema) if record["partition_by"] else df

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return its rows read back from storage."""
        self.save(name, df, partition_by=partition_by)
        return self.read(name)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view in the warehouse's database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def is_complete(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return table_exists(self.spark, self.folder, name)

    def label(self, name: str) -> str | None:
        """Return the table's label, or None if the table is unlabelled or does not exist."""
        return (
            files.read_latest_record(self.spark, f"{self.folder}/{name}") or {}
        ).get("label")

    def _record(self, name: str) -> dict:
        if record := files.read_latest_record(self.spark, f"{self.folder}/{name}"):
            return record
        raise FileNotFoundError(f"{self.folder} has no complete table {name}")

    def _path(self, name: str, record: dict) -> str:
        return f"{self.folder}/{name}/{record['subfolder']}"

    def _claim(self, database: str) -> bool:
        """Create the database if needed and return whether its location is this warehouse's root."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
            folder=self.folder,
        )
        location = self.spark.catalog.getDatabase(database).locationUri
        return files.qualify_path(self.spark, location) == self.folder

    def _register(self, name: str, record: dict, is_new: bool = False) -> None:
        """Register the current version in the catalog if the entry is missing or stale."""
        version = record["version"]
        catalog = self.spark.catalog
        table = self.sql_name(name)
        if is_new or (name, version) not in self._registered:
            catalog_entry = (
                not is_new and catalog.tableExists(table) and catalog.getTable(table)
            )
            if not catalog_entry or catalog_entry.description != f"version {version}":
                self._create_entry(name, record)
            self._registered.add((name, version))

    def _create_entry(self, name: str, record: dict) -> None:
        """Recreate the catalog entry. The table is external, so dropping it deletes no files."""
        table = self.sql_name(name)
        partition_cols = ", ".join(record["partition_by"])
        columns_ddl = StructType.fromJson(record["schema"]).toDDL()
        columns_ddl = columns_ddl.replace("{", "{{").replace("}", "}}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet COMMENT 'version {record['version']}' "
            f"{partition_cols and f'PARTITIONED BY ({partition_cols})'} LOCATION {{path}}",
            path=self._path(name, record),
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(table)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Enable concurrent output writers for a few ``partitions`` to avoid sorting in each task."""
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Spark falls back to sorting as soon as it has this many files open.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_value)


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Disable bin-packing of small files, so that no task reads more rows than one task wrote."""
    previous_value = spark.conf.get(_FILE_OPEN_COST_KEY)
    spark.conf.set(
        _FILE_OPEN_COST_KEY, spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    try:
        yield
    finally:
        spark.conf.set(_FILE_OPEN_COST_KEY, previous_value)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the warehouse at ``folder`` has a committed table called ``name``."""
    return files.read_latest_record(spark, f"{folder}/{name}") is not None
