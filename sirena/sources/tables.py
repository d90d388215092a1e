"""Landed tables of the workload and the raw call frame.

A data set is a folder of Parquet tables:

``incident_calls``
    one row per data line of every export, columns bound by each file's own
    header, all text, plus ``source_file`` (``<year folder>/<file name>``);
``export_files``
    the folder listing: path, size, modification time and header names;
``parish_catalog``
    the yearly editions of the official parish code list;
``province_list``
    the official province list.

``raw_calls`` is the frame every cleaning job starts from: the export's
column names, with the "no value" tokens turned into NULL exactly as a CSV
reader of the exports would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirena.functions.text import null_tokens

# Export column names (as written in the file headers) and the landed table's
# column for each; "extra" is the unnamed eighth column some exports carry.
CALL_COLUMNS = (
    ("Fecha", "fecha"),
    ("provincia", "provincia"),
    ("Canton", "canton"),
    ("Cod_Parroquia", "cod_parroquia"),
    ("Parroquia", "parroquia"),
    ("Servicio", "servicio"),
    ("Subtipo", "subtipo"),
    ("extra", "extra"),
)
EXPORT_NAMES = tuple(name for name, _ in CALL_COLUMNS)
LANDED_NAMES = tuple(name for _, name in CALL_COLUMNS)
LANDED_COLUMNS = ("source_file",) + LANDED_NAMES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def incident_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_calls")


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def parish_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parish_catalog")


def province_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "province_list")


def with_null_tokens(landed: DataFrame) -> DataFrame:
    """Landed call rows with export column names and "no value" tokens as NULL.

    ``source_file`` is kept as it is.  Columns a landed table lacks are NULL.
    """
    present = {c.lower() for c in landed.columns}
    cols: list[Column] = []
    for export_name, landed_name in CALL_COLUMNS:
        if landed_name in present:
            cols.append(null_tokens(F.col(landed_name)).alias(export_name))
        else:
            cols.append(F.lit(None).cast("string").alias(export_name))
    return landed.select(*cols, F.col("source_file"))


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw call rows of a data set, as read from the exports."""
    return with_null_tokens(incident_calls(spark, tables_dir))
