"""A Parquet table partitioned by batch number, such as the iteration number of a loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import files
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import create_literal_df


class BatchLog:
    """A log with one partition per batch. Writes are idempotent: rewriting a batch overwrites it.

    The log is stored in a new scratch directory whose name starts with ``prefix``.
    """

    def __init__(self, spark: SparkSession, prefix: str, schema: str):
        self.spark = spark
        self.folder = new_scratch_path(spark, prefix)
        self.schema = schema

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Overwrite the batch's partition with ``rows`` and return them read back from storage."""
        partition_path = f"{self.folder}/batch={batch}"
        rows.write.mode("overwrite").parquet(partition_path)
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not files.exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def before(self, batch: int) -> DataFrame:
        """Return the rows of earlier batches, i.e. the state before ``batch`` first ran."""
        return self.read().filter(F.col("batch") < batch).drop("batch")
