"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import SparkSession


class ManagedFolders:
    """Tracks the subdirectories that one writer creates in ``parent``, and only deletes those."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.parent = parent
        self._made: set[str] = set()

    def new(self, version: int) -> str:
        """Generate a unique directory name, even if a failed run used the same ``version``."""
        name = f"v{version}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return name

    def remove_all_but(self, retained_names: Collection[str]) -> None:
        """Delete the directories allocated by ``new``, except those in ``retained_names``."""
        for name in self._made.difference(retained_names):
            fs, path = resolve_hadoop_path(self.spark, f"{self.parent}/{name}")
            fs.delete(path, True)
            self._made.remove(name)

    def remove_within(self, name: str, subfolder: str) -> None:
        """Delete ``subfolder`` from a directory allocated by ``new``."""
        if name in self._made:
            fs, path = resolve_hadoop_path(
                self.spark, f"{self.parent}/{name}/{subfolder}"
            )
            fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_subfolders_excluding(
    spark: SparkSession, parent: str, names: Collection[str]
) -> list[str]:
    """List the immediate subdirectories of ``parent``, excluding those in ``names``."""
    fs, path = resolve_hadoop_path(spark, parent)
    entries = fs.listStatus(path) if fs.exists(path) else ()
    dir_names = {entry.getPath().getName() for entry in entries if entry.isDirectory()}
    return [f"{parent}/{name}" for name in sorted(dir_names.difference(names))]


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write one line of text, such as a progress marker, overwriting any existing file."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text written by ``write_marker``, or None if the file does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest complete record from ``write_record``, with its ``version``, or None."""
    records = []
    for slot in (0, 1):
        with suppress(json.JSONDecodeError):
            records.append(
                json.loads(read_marker(spark, f"{folder}/_record-{slot}.json") or "")
            )
    return max(records, key=lambda record: record["version"], default=None)


def write_record(spark: SparkSession, folder: str, version: int, **fields) -> None:
    """Write the next version of a directory's metadata record.

    Versions alternate between two files, so a partial write leaves the previous version intact.
    """
    payload = json.dumps({**fields, "version": version})
    write_marker(spark, f"{folder}/_record-{version % 2}.json", payload)
