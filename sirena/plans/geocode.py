"""Geocoding: raw call exports to the geocoded table and the clean fact.

Plan shape (one stage on the call side)::

    scan incident calls
      -> semi-join accepted files            (broadcast file list, size-checked)
      -> normalize + clean + province filter (narrow projection, codegen)
      -> left join catalogue (year, code)    (broadcast catalogue, size-checked)
      -> parse Fecha, add lineage columns

Neither the calls nor a hot parish are ever shuffled: both joins are
broadcast hash joins against small dimension tables.  The geocoded table is
written partitioned by ``catalog_year`` and ``archivo_origen`` with dynamic
partition overwrite, so re-processing a file replaces exactly its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirena.functions.dates import parse_call_date
from sirena.operators.catalog import match_catalog, match_edition
from sirena.functions.text import is_usable_province, null_tokens
from sirena.operators.cleaning import clean_calls, normalize_calls
from sirena.sources.exports import (
    accepted_files,
    base_name,
    calls_of_files,
    file_status,
    folder_year,
    select_input_files,
)
from sirena.sources.tables import CALL_COLUMNS

GEOCODED_COLUMNS = (
    "Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo",
    "prov_norm", "canton_norm", "parr_norm", "DPA_PARROQ", "catalog_year", "archivo_origen",
)
FACT_COLUMNS = (
    "Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo", "DPA_PARROQ",
)
PARTITION_COLUMNS = ("catalog_year", "archivo_origen")

GEOCODED_SCHEMA = T.StructType(
    [T.StructField("Fecha", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in GEOCODED_COLUMNS[1:11]]
    + [T.StructField("catalog_year", T.IntegerType(), True), T.StructField("archivo_origen", T.StringType(), True)]
)


@dataclass(frozen=True)
class Inputs:
    """The three inputs of geocoding: raw calls, folder listing and catalogue."""

    calls: DataFrame
    listing: DataFrame
    catalog: DataFrame


def tag_source(calls: DataFrame) -> DataFrame:
    """Add ``catalog_year`` (folder year) and ``archivo_origen`` (file name)."""
    return calls.withColumns(
        {
            "catalog_year": folder_year(F.col("source_file")),
            "archivo_origen": base_name(F.col("source_file")),
        }
    )


def geocode(inputs: Inputs) -> DataFrame:
    """Geocoded rows of every accepted export (the full geocoded table).

    One row per call line of an accepted file with a usable province;
    ``DPA_PARROQ`` is the call's cleaned code when the folder year's edition
    lists it, else NULL.
    """
    accepted = accepted_files(inputs.listing, inputs.catalog)
    calls = calls_of_files(inputs.calls, accepted)
    cleaned = tag_source(clean_calls(calls))
    matched = match_catalog(cleaned, inputs.catalog)
    return matched.select(
        parse_call_date(F.col("Fecha")).alias("Fecha"), *GEOCODED_COLUMNS[1:]
    )


def geocode_file(calls: DataFrame, catalog: DataFrame, source_file: str, edition: int) -> DataFrame:
    """Geocode the rows of one export against one given catalogue edition.

    No name-pattern or header checks apply; an edition that does not exist
    matches nothing and, because the result is joined to the editions,
    gives no rows.
    """
    rows = calls.where(F.col("source_file") == source_file)
    cleaned = clean_calls(rows)
    matched = match_edition(cleaned, catalog, edition)
    has_edition = catalog.where(F.col("edition_year") == edition).select(F.lit(1).alias("_e")).limit(1)
    return matched.where(has_edition.exists()).select(
        parse_call_date(F.col("Fecha")).alias("Fecha"), *GEOCODED_COLUMNS[1:11]
    )


def fact_from_geocoded(geocoded: DataFrame) -> DataFrame:
    """The clean fact: matched rows only, helper columns dropped."""
    return geocoded.where(F.col("DPA_PARROQ").isNotNull()).select(*FACT_COLUMNS)


def fact(inputs: Inputs) -> DataFrame:
    """The clean fact as a plan over the raw inputs (nothing is written)."""
    return fact_from_geocoded(geocode(inputs))


def rejected_rows(inputs: Inputs) -> DataFrame:
    """Raw rows of accepted files that do not reach the fact, with the reason.

    ``motivo`` is ``sin provincia`` for an unusable province, else
    ``sin codigo``.  Raw columns come back as the exports hold them, "no
    value" tokens such as ``NA`` included; ``inputs.calls`` are landed rows.
    """
    accepted = accepted_files(inputs.listing, inputs.catalog)
    calls = calls_of_files(inputs.calls, accepted)
    raw_cols = [F.col(landed).alias(f"_raw_{name}") for name, landed in (*CALL_COLUMNS, ("source_file", "source_file"))]
    read = [null_tokens(F.col(landed)).alias(name) for name, landed in CALL_COLUMNS]
    normalized = normalize_calls(calls.select(*read, "source_file", *raw_cols))
    normalized = tag_source(normalized.withColumn("_keep", is_usable_province(F.col("provincia"))))
    matched = match_catalog(normalized, inputs.catalog)
    rejected = matched.where(~F.col("_keep") | F.col("DPA_PARROQ").isNull())
    motivo = F.when(~F.col("_keep"), F.lit("sin provincia")).otherwise(F.lit("sin codigo"))
    names = (
        ("source_file", "source_file"), ("Fecha", "fecha"), ("provincia", "provincia"),
        ("Canton", "canton"), ("Cod_Parroquia", "cod_parroquia"), ("Parroquia", "parroquia"),
        ("Servicio", "servicio"), ("Subtipo", "subtipo"),
    )
    return rejected.select(*[F.col(f"_raw_{s}").alias(d) for s, d in names], motivo.alias("motivo"))


def write_geocoded(geocoded: DataFrame, path: str) -> None:
    """Write the geocoded table partitioned by year and file.

    Dynamic partition overwrite replaces only the partitions present in
    ``geocoded``, so processing a file again replaces its rows and leaves
    other files alone.  Rows are not repartitioned by file first: a single
    export may hold a large share of the calls, and each task simply writes
    the partitions its rows belong to.
    """
    (
        geocoded.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_geocoded(spark: SparkSession, path: str) -> DataFrame:
    """Read a geocoded table back with its declared schema.

    The declared schema keeps partition values as written (no type
    inference on file names such as ``x (1).csv``).
    """
    return spark.read.schema(GEOCODED_SCHEMA).parquet(path).select(*GEOCODED_COLUMNS)


def coverage_inputs(inputs: Inputs) -> DataFrame:
    """Accepted files with their file name, for per-file reports."""
    status = file_status(inputs.listing, inputs.catalog).where(F.col("status") == "accepted")
    chosen = select_input_files(inputs.listing)
    return status.join(chosen.select("file_path", "archivo"), "file_path").select(
        "file_path", "catalog_year", "archivo"
    )
