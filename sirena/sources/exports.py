"""Choosing, vetting and reading the monthly call exports.

Exports sit in year folders (``2021/emergencias_2021_07_b0000.csv``).  The
folders also hold earlier outputs of the cleaning stage
(``*_georreferenciado.csv``), backups, notes and workbooks, which must never
be read as calls.  Every chosen file gets a status - accepted, or rejected
with a reason - so that one bad file never stops a run, and only accepted
files are processed.

All of this works on the folder listing (one row per file), which is tiny
next to the calls; the calls themselves are only filtered by a semi-join
against the accepted list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirena.sources.tables import LANDED_NAMES

EXPORT_NAME_PATTERN = r"^(emergencias|incidentes)_[^/]*\.csv$"
EARLIER_OUTPUT_SUFFIX = "_georreferenciado.csv"
# Earlier merges of such outputs; counting them too would double their calls.
MERGED_OUTPUT_SUFFIX = "_completo_georreferenciado.csv"
YEAR_FOLDER_PATTERN = r"^[0-9]{4}$"

# Columns an export must have to be geocoded; Servicio and Subtipo are optional.
REQUIRED_EXPORT_COLUMNS = ("Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia")

BYTE_ORDER_MARK = "﻿"

# Largest folder listing that is broadcast to the call scan; beyond it the
# semi-join shuffles like any other join.
MAX_BROADCAST_FILES = 200_000


def folder_of(path: Column) -> Column:
    """Text before the first ``/`` of a listing path."""
    return F.substring_index(path, "/", 1)


def name_in_folder(path: Column) -> Column:
    """Text after the first ``/`` of a listing path."""
    return F.regexp_extract(path, r"^[^/]*/(.*)$", 1)


def base_name(path: Column) -> Column:
    """Text after the last ``/`` (the file's own name, never URL-escaped)."""
    return F.substring_index(path, "/", -1)


def folder_year(path: Column) -> Column:
    """Folder year of a listing path as an int; NULL if the folder is not a year."""
    folder = folder_of(path)
    return F.when(folder.rlike(YEAR_FOLDER_PATTERN), folder.cast("int"))


def select_input_files(listing: DataFrame) -> DataFrame:
    """Exports to process: ``(file_path, catalog_year, archivo)``.

    A file is chosen when its folder is a four-digit year and its name
    matches ``emergencias_*.csv`` or ``incidentes_*.csv`` (case-sensitive)
    without being an earlier output (``*_georreferenciado.csv``).  One
    pattern test covers both name families, so no file is chosen twice.
    """
    path = F.col("file_path")
    name = name_in_folder(path)
    chosen = (
        folder_of(path).rlike(YEAR_FOLDER_PATTERN)
        & name.rlike(EXPORT_NAME_PATTERN)
        & ~name.endswith(EARLIER_OUTPUT_SUFFIX)
    )
    return listing.where(chosen).select(
        "file_path",
        folder_year(path).alias("catalog_year"),
        name.alias("archivo"),
    )


def clean_header(header: Column) -> Column:
    """Header names with a leading byte-order mark and surrounding spaces removed."""
    return F.transform(
        header, lambda h: F.trim(F.regexp_replace(h, "^" + BYTE_ORDER_MARK, ""))
    )


def missing_required(header: Column, required: Sequence[str] = REQUIRED_EXPORT_COLUMNS) -> Column:
    """Required names absent from a header, in the required order."""
    names = F.coalesce(clean_header(header), F.array().cast("array<string>"))
    wanted = F.array(*[F.lit(r) for r in required])
    return F.filter(wanted, lambda r: ~F.array_contains(names, r))


def catalog_years(catalog: DataFrame) -> DataFrame:
    """Distinct edition years present in the catalogue table."""
    return catalog.select(F.col("edition_year").alias("year")).distinct()


def file_status(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status of every chosen export: ``(file_path, catalog_year, status, reason)``.

    Rejected with ``no catalogue edition`` when the folder year has no
    catalogue edition, else with ``missing columns: ...`` naming absent
    required columns, else accepted with a NULL reason.  A header-only file
    is accepted.  Both inputs are small (one row per file, one per edition).
    """
    chosen = select_input_files(listing).join(
        listing.select("file_path", "header"), "file_path"
    )
    years = catalog_years(catalog).withColumn("has_edition", F.lit(True))
    with_year = chosen.join(
        F.broadcast(years), chosen["catalog_year"] == years["year"], "left"
    )
    missing = missing_required(F.col("header"))
    status = (
        F.when(F.col("has_edition").isNull(), F.lit("rejected"))
        .when(F.size(missing) > 0, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    reason = F.when(F.col("has_edition").isNull(), F.lit("no catalogue edition")).when(
        F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))
    )
    return with_year.select(
        "file_path", "catalog_year", status.alias("status"), reason.alias("reason")
    )


def status_counts(status: DataFrame) -> DataFrame:
    """Accepted and rejected files: ``(aceptados, rechazados)``."""
    return status.agg(
        F.count_if(F.col("status") == "accepted").alias("aceptados"),
        F.count_if(F.col("status") == "rejected").alias("rechazados"),
    )


def accepted_files(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted exports: ``(file_path, catalog_year)``."""
    return (
        file_status(listing, catalog)
        .where(F.col("status") == "accepted")
        .select("file_path", "catalog_year")
    )


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; above the bound the frame
    is returned as it is and the planner shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def calls_of_files(calls: DataFrame, files: DataFrame, max_broadcast: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Calls whose ``source_file`` is among ``files.file_path`` (a semi-join).

    The name passes through ``explode``, so that the conditions which chose the files
    are not tested again on every call.
    """
    keys = bounded_broadcast(files.select(F.explode(F.array("file_path")).alias("_file")), max_broadcast)
    return calls.join(keys, calls["source_file"] == keys["_file"], "left_semi")


def file_manifest(listing: DataFrame) -> DataFrame:
    """Chosen exports with sizes: ``(file_path, byte_size, size_mb, total_bytes)``.

    ``total_bytes`` is the sum over all chosen files, repeated on each row;
    it is a scalar subquery, so no task ever holds the whole listing.
    """
    from sirena.functions.formatting import round_half_even

    chosen = select_input_files(listing).join(
        listing.select("file_path", "byte_size"), "file_path"
    )
    total = chosen.select(F.coalesce(F.sum("byte_size"), F.lit(0)).cast("bigint")).scalar()
    return chosen.select(
        "file_path",
        "byte_size",
        round_half_even(F.col("byte_size") / 1048576.0).alias("size_mb"),
        total.alias("total_bytes"),
    )


# ---------------------------------------------------------------------------
# Reading CSV exports
# ---------------------------------------------------------------------------

def header_names(header: Column) -> Column:
    """The names of ``clean_header`` in lower case."""
    return F.transform(clean_header(header), F.lower)


def read_by_header(
    spark: SparkSession, root: str, files: DataFrame, columns: dict[str, str], sep: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files whose columns differ, as text, binding each file's columns by its own header.

    ``files`` has ``file_path`` (relative to ``root``) and ``header``; ``columns`` gives for each
    name in a header, in lower case, the column it goes to.  A column that a file lacks is
    NULL.  Files with equally many columns are one scan by position, as a line shorter than its
    schema is costly to read; the positions are looked up in the small table of headers.

    Values may hold separators, quotes and line breaks.  For the sake of line breaks a
    file is read by one task; files are many.
    """
    names = header_names(F.col("header"))
    places = files.select("file_path", *[F.array_position(names, n).alias(f"_{c}") for n, c in columns.items()])
    by_width = files.groupBy(F.size("header").alias("width")).agg(F.collect_list("file_path").alias("paths")).collect()
    fields = [f"_{i}" for i in range(max([row.width for row in by_width], default=1))]
    rows = spark.createDataFrame([], ", ".join(f"{f} string" for f in ["source_file", *fields]))
    relative = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    decoded = F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))
    for width, paths in sorted(by_width):
        scan = (
            spark.read.schema(T.StructType([T.StructField(f, T.StringType(), True) for f in fields[:width]]))
            .options(sep=sep, header=True, encoding=encoding, quote='"', escape='"', mode="PERMISSIVE", multiLine=True)
            .csv([f"{root.rstrip('/')}/{path}" for path in sorted(paths)])
            .select(F.when(relative.contains("%"), decoded).otherwise(relative).alias("source_file"), *fields[:width])
        )
        rows = rows.unionByName(scan, allowMissingColumns=True)
    values = F.array(*fields)
    return rows.join(bounded_broadcast(places, MAX_BROADCAST_FILES), F.col("source_file") == F.col("file_path")).select(
        "source_file", *[F.get(values, F.col(f"_{c}").cast("int") - 1).alias(c) for c in columns.values()]
    )


def sniff_headers(spark: SparkSession, root: str, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """Header names of exports whose listing does not record them.

    Reads only the first split of each file and keeps its first line: rows
    of a split arrive in file order, and the partial aggregate of the one
    task holding byte 0 of a file sees that line first.
    """
    root = root.rstrip("/")
    lines = spark.read.text([f"{root}/{p}" for p in paths]).select(
        "value", F.col("_metadata.file_path").alias("_uri"), F.col("_metadata.file_block_start").alias("_start")
    )
    first = lines.where(F.col("_start") == 0).groupBy("_uri").agg(F.first("value").alias("line"))
    relative = F.regexp_extract(F.col("_uri"), r"([^/]+/[^/]+)$", 1)
    names = F.transform(F.split(F.col("line"), sep), lambda n: F.regexp_replace(n, '^"|"$', ""))
    return first.select(
        F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))).alias("file_path"), names.alias("header")
    )


def read_call_exports(
    spark: SparkSession,
    root: str,
    listing: DataFrame,
    sep: str = ";",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read semicolon-separated exports, binding columns by each file's header.

    ``listing`` gives ``file_path`` (relative to ``root``) and ``header``;
    CSV files whose header the listing lacks are sniffed first.
    Names are compared without regard to case; the blank eighth column is ``extra``.

    Returns the landed call shape: ``source_file`` and the eight raw columns
    (lower-case names), with NULL where a file lacks a column.
    """
    root = root.rstrip("/")
    known = listing.where(F.col("header").isNotNull()).select("file_path", "header")
    unknown = [
        r[0]
        for r in listing.where(F.col("header").isNull() & F.col("file_path").endswith(".csv"))
        .select("file_path")
        .collect()
    ]
    if unknown:
        known = known.unionByName(sniff_headers(spark, root, unknown, sep))
    return read_by_header(spark, root, known, {"" if c == "extra" else c: c for c in LANDED_NAMES}, sep, encoding)
