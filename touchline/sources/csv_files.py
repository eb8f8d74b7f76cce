"""CSV feed I/O for batch files, streaming directories and archive tables of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Malformed or missing values become null and the rest of the row is kept. Date and timestamp
# formats are strict, so that a line truncated mid-timestamp is not parsed as an earlier time.
FIELD_OPTIONS = {
    "sep": ",",
    "escape": '"',
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enableDateTimeParsingFallback": "false",
}
FILE_OPTIONS = {**FIELD_OPTIONS, "header": "true"}

# Multiline CSV files cannot be split across tasks, so exports limit the rows per file.
ROWS_PER_FILE = 100_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header, mapping fields to columns by position.

    If ``schema`` is omitted it is inferred, which requires an extra pass over the files.
    """
    reader = spark.read.options(
        **{**FILE_OPTIONS, "inferSchema": schema is None, **options}
    )
    return reader.csv(path, schema=schema)


def write_csv(rows: DataFrame, folder: str, **options: str | bool) -> None:
    """Write untrimmed CSV for ``read_csv``. Nulls and empty strings are written identically."""
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(
        **{**FILE_OPTIONS, **no_trim_options, "emptyValue": "", **options}
    ).csv(folder)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def read_csv_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the CSV files that arrive in ``folder``, using the same options as ``read_csv``."""
    return spark.readStream.options(**{**FILE_OPTIONS, **options}).csv(
        folder, schema=schema
    )


def drop_header_lines(archive_df: DataFrame) -> DataFrame:
    """Return the lines of a ``(file_name, line_no, line_text)`` archive, excluding file headers."""
    return archive_df.filter(F.col("line_no") != 1).select("line_text")


def parse_archive_lines(archive_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse an archive's non-blank lines into the columns of ``schema``, all as strings."""
    fields = F.from_csv(
        "line_text", to_string_schema(schema).simpleString(), FIELD_OPTIONS
    )
    lines_df = drop_header_lines(archive_df).filter(F.trim("line_text") != "")
    return lines_df.select(fields.alias("fields")).select("fields.*")


def unpack_archive(archive_df: DataFrame, schema: StructType, folder: str) -> None:
    """Append an archive's lines to ``folder`` as CSV files.

    Each task writes one file with its own header. No shuffle is needed, and a large archived file
    is written as multiple part files instead of going through a single task.
    """
    # Spark's CSV reader skips a tab-only line as blank; a trailing comma preserves it as a row.
    line = F.regexp_replace("line_text", r"\A *[\x00-\x1f][\x00-\x20]*\z", "$0,")
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header = F.lit(",".join(schema.names) + "\n")
    lines_df = drop_header_lines(archive_df).select(
        F.when(is_first_row, F.concat(header, line)).otherwise(line)
    )
    lines_df.write.mode("append").option("maxRecordsPerFile", 0).text(folder)
