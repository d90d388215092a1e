"""Writers and readers for the job outputs: Parquet, CSV and the metadata JSON.

CSV is for exchange only (marts for the dashboard, review exports); tables
that later jobs read are Parquet.  CSV writes keep leading and trailing
spaces (Spark's writer trims them by default), quote with doubled quotes,
and write NULL as an empty field and an empty text as ``""``, so a round
trip gives back exactly what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On read, an unquoted empty field is NULL and a quoted one ("") is ''.
# Spark maps both to its null text, so the null text is set to a character
# that never occurs in the data: unquoted empty fields still become NULL
# (the parser substitutes the null text for them) and "" stays ''.
_READ_NULL_TEXT = "\u0000"
CSV_READ_OPTIONS = {
    "nullValue": _READ_NULL_TEXT,
    "emptyValue": "",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    # Values may hold line breaks; a part file is then read by one task.
    "multiLine": "true",
}

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("total_registros", T.LongType(), True),
        T.StructField("anos", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("provincias", T.LongType(), True),
        T.StructField("servicios", T.LongType(), True),
        T.StructField("columnas", T.ArrayType(T.StringType(), True), True),
    ]
)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated UTF-8 text with a header line, one part file per task."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """As ``write_csv`` but as a single part file; for small tables (marts) only."""
    write_csv(df.coalesce(1), path)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_typed_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema (no inference pass)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(paths)


def read_lenient_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read CSV with every column as text, so nothing fails and codes keep zeros."""
    return read_typed_csv(spark, list(paths), text_schema(columns))


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row frame as one JSON object; non-ASCII text is kept as is."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType = METADATA_SCHEMA) -> DataFrame:
    """Read a record written by ``write_json_record`` (or a pretty-printed file)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
