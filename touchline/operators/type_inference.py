"""Infer the narrowest data type that fits every value of a string column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import is_full_match

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
DATE = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# The numeric types and the temporal types are each ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "date", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _TIMESTAMP, _STRING = range(len(TYPES))
_TYPE_PATTERNS = {"int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN, "date": DATE}


def infer_types(df: DataFrame) -> DataFrame:
    """Return ``(column_no, column_name, inferred_type)`` for each column of an all-string table.

    A single "NA" is enough to infer a column as string, which helps detect such placeholders.
    Columns that mix numbers and dates, or have no non-null values, are also inferred as string.
    """
    null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    values_df = df.unionByName(null_row_df, allowMissingColumns=True).select(
        F.posexplode(F.array(*map(_quoted_col, df.columns))).alias("position", "text")
    )
    min_index = F.min("fits")
    max_index = F.max("fits")
    type_index = F.when(
        (min_index >= _DATE) | (max_index <= _DOUBLE), max_index
    ).otherwise(_STRING)
    return (
        values_df.withColumn("fits", _narrowest_type_index(F.col("text")))
        .groupBy("position")
        .agg(F.get(F.lit(list(TYPES)), type_index).alias("inferred_type"))
        .select(
            (F.col("position") + 1).alias("column_no"),
            F.get(F.lit(df.columns), "position").alias("column_name"),
            "inferred_type",
        )
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string table to the type inferred by ``infer_types``."""
    inferred = {row.column_name: row.inferred_type for row in infer_types(df).collect()}
    types = {
        name: dtype.replace("timestamp", "timestamp_ntz")
        for name, dtype in inferred.items()
    }
    return df.select(
        [_quoted_col(name).cast(types[name]).alias(name) for name in df.columns]
    )


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as a string, integer or date; return null unless the entire value is valid."""
    if data_type == "string":
        return text
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name}`")


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``TYPES`` of the first type that fits a value, or null for null input."""
    integer_type_index = (
        F.when(text.try_cast("int").isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    is_valid_date = F.left(text, F.lit(10)).try_cast("date").isNotNull()
    return (
        F.when(text.isNull(), None)
        .when(F.ascii(text) > ord("9"), _STRING)
        .when(is_full_match(text, INTEGER_PATTERN), integer_type_index)
        .when(is_full_match(text, NUMBER_PATTERN), _DOUBLE)
        .when(is_full_match(text, DATE) & is_valid_date, _DATE)
        .when(is_full_match(text, f"{DATE} {TIME_PATTERN}") & is_valid_date, _TIMESTAMP)
        .otherwise(_STRING)
    )
