"""End-to-end jobs that write tables and files, as a data team runs them.

Every job here writes under a fresh run folder inside the session's shared
work folder (``sirena.session.run_dir``) and returns what it wrote, read
back from storage, so the result also proves the round trip.  Reports
("steps that must be reported": coverage, counts before and after a filter,
rows per file) are written as small tables beside the main output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirena.functions.dates import timestamp_text
from sirena.functions.formatting import percent
from sirena.operators import marts, quality, reports, search
from sirena.operators.consolidate import union_common_columns
from sirena.plans import geocode as geo
from sirena.plans.jobs import read_inputs
from sirena.plans.jobs import geocode_single_file as single_file_rows
from sirena.session import run_dir
from sirena.sources import exports, sinks, tables


# ---------------------------------------------------------------------------
# Geocoding
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class GeocodeRun:
    """Locations written by one geocoding run."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/geocoded"

    @property
    def status(self) -> str:
        return f"{self.root}/reports/file_status"

    @property
    def coverage_file(self) -> str:
        return f"{self.root}/reports/coverage_by_file"

    @property
    def coverage_year(self) -> str:
        return f"{self.root}/reports/coverage_by_year"


def run_geocode(spark: SparkSession, inputs: geo.Inputs, root: str) -> GeocodeRun:
    """Geocode every accepted export into a table partitioned by year and file.

    Writes the file status table (accepted or rejected with reason), the
    geocoded table, and coverage per file and per year computed from the
    written table (one scan of it).
    """
    run = GeocodeRun(root)
    status = exports.file_status(inputs.listing, inputs.catalog)
    sinks.write_parquet(status, run.status)
    geo.write_geocoded(geo.geocode(inputs), run.table)
    table = geo.read_geocoded(spark, run.table)
    accepted = geo.coverage_inputs(inputs)
    per_file = quality.coverage_by_file(table, accepted)
    sinks.write_parquet(per_file, run.coverage_file)
    sinks.write_parquet(quality.coverage_rollup(spark.read.parquet(run.coverage_file)), run.coverage_year)
    return run


def geocode_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocode all accepted exports; returns the written geocoded table."""
    run = run_geocode(spark, read_inputs(spark, tables_dir), run_dir(spark, "geocode"))
    return geo.read_geocoded(spark, run.table)


def geocode_single_file(
    spark: SparkSession, tables_dir: str, source_file: str | None = None, edition: int | None = None
) -> DataFrame:
    """Geocode one export against one edition, writing rows and coverage reports."""
    root = run_dir(spark, "geocode-file")
    rows = single_file_rows(spark, tables_dir, source_file, edition)
    sinks.write_parquet(rows, f"{root}/geocoded")
    written = spark.read.parquet(f"{root}/geocoded")
    catalog = tables.parish_catalog(spark, tables_dir)
    known = edition is None or not catalog.where(F.col("edition_year") == edition).isEmpty()
    error = F.lit(None if known else f"no catalogue edition {edition}").cast("string")
    sinks.write_parquet(quality.coverage(written).withColumn("error", error), f"{root}/reports/coverage")
    sinks.write_parquet(quality.unmatched_places(written), f"{root}/reports/unmatched_places")
    return written


# ---------------------------------------------------------------------------
# Consolidation and the fact
# ---------------------------------------------------------------------------

YEARLY_COLUMNS = geo.GEOCODED_COLUMNS[:11] + ("archivo_origen",)


def yearly_table_name(year: int) -> str:
    return f"geocodificado_{year}"


def write_yearly(spark: SparkSession, geocoded_path: str, year: int, path: str) -> DataFrame:
    """One year of the geocoded table (partition-pruned read) as its own table."""
    table = geo.read_geocoded(spark, geocoded_path).where(F.col("catalog_year") == year)
    sinks.write_parquet(table.select(*YEARLY_COLUMNS), path)
    written = spark.read.parquet(path)
    reports_dir = f"{path}_reports"
    sinks.write_parquet(
        written.groupBy("archivo_origen").agg(F.count(F.lit(1)).alias("cantidad")).orderBy("archivo_origen"),
        f"{reports_dir}/rows_per_file",
    )
    summary = written.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count("DPA_PARROQ").alias("georreferenciados"),
        F.count_if(F.col("DPA_PARROQ").isNull()).alias("sin_georreferenciar"),
        percent(F.count("DPA_PARROQ"), F.count(F.lit(1))).alias("porcentaje_exito"),
        percent(F.count_if(F.col("DPA_PARROQ").isNull()), F.count(F.lit(1))).alias("porcentaje_fallo"),
        F.count_distinct("archivo_origen").alias("archivos"),
        F.min("Fecha").alias("fecha_min"),
        F.max("Fecha").alias("fecha_max"),
    )
    sinks.write_parquet(summary, f"{reports_dir}/summary")
    return written


def _years(spark: SparkSession, geocoded_path: str) -> list[int]:
    rows = geo.read_geocoded(spark, geocoded_path).select("catalog_year").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def consolidate_year(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Merge one year's geocoded files into a yearly table (default: earliest year).

    Only files of that year are geocoded.
    """
    root = run_dir(spark, "consolidate-year")
    inputs = read_inputs(spark, tables_dir)
    if year is None:
        year = exports.accepted_files(inputs.listing, inputs.catalog).agg(F.min("catalog_year")).first()[0]
        if year is None:
            return spark.createDataFrame([], geo.GEOCODED_SCHEMA).select(*YEARLY_COLUMNS)
    of_year = geo.Inputs(
        calls=inputs.calls.where(exports.folder_year(F.col("source_file")) == year),
        listing=inputs.listing.where(exports.folder_year(F.col("file_path")) == year),
        catalog=inputs.catalog,
    )
    run = run_geocode(spark, of_year, f"{root}/geocode")
    return write_yearly(spark, run.table, year, f"{root}/yearly/{yearly_table_name(year)}")


def consolidate_all(spark: SparkSession, yearly: dict[int, DataFrame], path: str) -> DataFrame:
    """Stack yearly tables on their common columns, tagging each with its table name."""
    frames = [
        df.withColumns({"catalog_year": F.lit(y).cast("int"), "archivo_origen": F.lit(yearly_table_name(y))})
        for y, df in sorted(yearly.items())
    ]
    stacked = union_common_columns(frames)
    cols = [c for c in geo.GEOCODED_COLUMNS if c in stacked.columns]
    sinks.write_parquet(stacked.select(*cols), path)
    written = spark.read.parquet(path)
    sinks.write_parquet(
        written.groupBy("archivo_origen").agg(F.count(F.lit(1)).alias("cantidad")), f"{path}_reports/rows_per_table"
    )
    sinks.write_parquet(quality.coverage(written), f"{path}_reports/coverage")
    return written


def consolidate_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocode, consolidate every year, then stack the years on shared columns."""
    root = run_dir(spark, "consolidate-all")
    run = run_geocode(spark, read_inputs(spark, tables_dir), f"{root}/geocode")
    yearly = {
        y: write_yearly(spark, run.table, y, f"{root}/yearly/{yearly_table_name(y)}") for y in _years(spark, run.table)
    }
    if not yearly:
        return spark.createDataFrame([], geo.GEOCODED_SCHEMA)
    return consolidate_all(spark, yearly, f"{root}/all_years").select(*geo.GEOCODED_COLUMNS)


def finalize(spark: SparkSession, geocoded: DataFrame, path: str) -> DataFrame:
    """Write the clean fact, observing rows before and after the match filter."""
    before = Observation("geocoded_rows")
    after = Observation("fact_rows")
    fact = geo.fact_from_geocoded(geocoded.observe(before, F.count(F.lit(1)).alias("n"))).observe(
        after, F.count(F.lit(1)).alias("n")
    )
    sinks.write_parquet(fact, path)
    n_before = before.get.get("n", 0)
    n_after = after.get.get("n", 0)
    counts = spark.createDataFrame(
        [(n_before, n_after, n_before - n_after)], "antes bigint, despues bigint, eliminadas bigint"
    )
    sinks.write_parquet(counts, f"{path}_reports/filter_counts")
    return spark.read.parquet(path)


def finalize_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocode, then write the clean fact table; returns the written fact."""
    root = run_dir(spark, "finalize")
    run = run_geocode(spark, read_inputs(spark, tables_dir), f"{root}/geocode")
    return finalize(spark, geo.read_geocoded(spark, run.table), f"{root}/fact")


# ---------------------------------------------------------------------------
# Marts, reports and round trips
# ---------------------------------------------------------------------------


def write_marts(spark: SparkSession, counts: DataFrame, root: str) -> DataFrame:
    """Write the counts of ``marts.all_marts`` as marts with the metadata; returns the seven marts.

    The long table is written once (Parquet), then each mart is written as
    its own comma-separated file with header and the metadata record as one
    JSON object, all from the small written table.
    """
    sinks.write_parquet(counts, f"{root}/all")
    long_marts = spark.read.parquet(f"{root}/all")
    for mart, (file_name, _, _) in marts.MART_FILES.items():
        sinks.write_single_csv(marts.mart_table(long_marts, mart), f"{root}/{file_name}.csv")
    sinks.write_json_record(marts.metadata_from_marts(long_marts), f"{root}/metadatos.json")
    return marts.marts_only(long_marts)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven count tables of the reporting layer, written with the metadata record."""
    root = run_dir(spark, "marts")
    return write_marts(spark, marts.all_marts(geo.fact(read_inputs(spark, tables_dir))), root)


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every table behind the reporting page in one run.

    The marts are computed in one scan of the fact; KPIs, heat map, weekday
    bars, province series, service comparison and parish ranking are derived
    from the written marts and written next to them.  Returns an index of
    the written tables with their row counts.
    """
    root = run_dir(spark, "dashboard")
    long_marts = write_marts(spark, marts.all_marts(geo.fact(read_inputs(spark, tables_dir))), f"{root}/marts")
    ym = marts.mart_table(long_marts, "ano_mes").withColumnsRenamed({"Año": "Ano"})
    wd = marts.mart_table(long_marts, "dia_semana")
    prov = marts.mart_table(long_marts, "provincia")
    series = marts.mart_table(long_marts, "evolucion_provincia").withColumnsRenamed({"Año_Mes": "Ano_Mes"})
    service = marts.mart_table(long_marts, "ano_servicio").withColumnsRenamed({"Año": "Ano"})
    parishes = marts.mart_table(long_marts, "ranking_parroquias")
    metadata = spark.read.schema(sinks.METADATA_SCHEMA).json(f"{root}/marts/metadatos.json")
    metadata = metadata.select(
        "*", F.array_min("anos").alias("primer_ano"), F.array_max("anos").alias("ultimo_ano")
    )
    outputs = {
        "kpis": reports.dashboard_kpis(
            metadata, reports.peak_weekday(wd), reports.peak_and_trough_month(ym), reports.mean_monthly_count(ym)
        ),
        "heatmap": reports.pivot_year_month(ym),
        "weekday_bars": wd.withColumn("Dia", reports.weekday_name("DiaSemana")).orderBy("DiaSemana"),
        "province_series": reports.top_province_series(series, prov, 5),
        "service_comparison": service.orderBy("Ano", "Servicio"),
        "parish_ranking": reports.top_parishes(parishes, 30),
    }
    index = []
    for name, df in outputs.items():
        path = f"{root}/reports/{name}"
        sinks.write_parquet(df, path)
        index.append((name, path))
    rows = [
        spark.read.parquet(path).select(F.lit(name).alias("informe"), F.lit(path).alias("ruta")).groupBy(
            "informe", "ruta"
        ).agg(F.count(F.lit(1)).alias("filas"))
        for name, path in index
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("informe", "filas", "ruta")


def scan_typed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly province mart as CSV and read it back with its declared types."""
    root = run_dir(spark, "typed-csv")
    mart = marts.count_by_month_province(geo.fact(read_inputs(spark, tables_dir)))
    schema = T.StructType(
        [
            T.StructField("Ano_Mes", T.StringType(), True),
            T.StructField("provincia", T.StringType(), True),
            T.StructField("Cantidad", T.LongType(), True),
        ]
    )
    sinks.write_csv(mart, f"{root}/evolucion_provincia")
    return sinks.read_typed_csv(spark, f"{root}/evolucion_provincia", schema)


def scan_lenient_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each yearly geocoded table as CSV and read them all back as text."""
    root = run_dir(spark, "lenient-csv")
    run = run_geocode(spark, read_inputs(spark, tables_dir), f"{root}/geocode")
    paths = []
    for year in _years(spark, run.table):
        yearly = write_yearly(spark, run.table, year, f"{root}/yearly/{yearly_table_name(year)}")
        path = f"{root}/yearly_csv/{yearly_table_name(year)}"
        sinks.write_csv(yearly.withColumn("Fecha", timestamp_text("Fecha")), path)
        paths.append(path)
    if not paths:
        return spark.createDataFrame([], sinks.text_schema(YEARLY_COLUMNS))
    return sinks.read_lenient_csv(spark, paths, YEARLY_COLUMNS)


REVIEW_COLUMNS = (
    "Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo", "catalog_year", "archivo_origen",
)


def export_review_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unmatched geocoded calls as CSV for manual review; return it read back."""
    root = run_dir(spark, "review")
    run = run_geocode(spark, read_inputs(spark, tables_dir), f"{root}/geocode")
    unmatched = geo.read_geocoded(spark, run.table).where(F.col("DPA_PARROQ").isNull())
    review = unmatched.select(
        timestamp_text("Fecha").alias("Fecha"),
        *REVIEW_COLUMNS[1:7],
        F.col("catalog_year").cast("string").alias("catalog_year"),
        "archivo_origen",
    )
    sinks.write_csv(review, f"{root}/sin_georreferenciar")
    return sinks.read_lenient_csv(spark, [f"{root}/sin_georreferenciar"], REVIEW_COLUMNS)


def metadata_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metadata record as one JSON object and read it back."""
    root = run_dir(spark, "metadata")
    meta = marts.dataset_metadata(geo.fact(read_inputs(spark, tables_dir)))
    record = meta.select(*[f.name for f in sinks.METADATA_SCHEMA.fields])
    sinks.write_json_record(record, f"{root}/metadatos.json")
    return sinks.read_json_record(spark, f"{root}/metadatos.json")


# ---------------------------------------------------------------------------
# Investigation of one export
# ---------------------------------------------------------------------------


def diagnose(raw: DataFrame, catalog: DataFrame, province: str, canton: str, parish: str) -> DataFrame:
    """Quality findings for raw rows of one export as ``(chequeo, detalle, valor)``.

    Stray column fill and sample, province values, invalid provinces by
    reason, distinct counts per column, and place searches in the calls and
    the catalogue.  Every figure is an aggregate of a distributed plan; only
    the final small table is assembled.
    """
    def rows(df: DataFrame, check: str, detail: F.Column, value: F.Column) -> DataFrame:
        return df.select(F.lit(check).alias("chequeo"), detail.cast("string").alias("detalle"), value.cast("string").alias("valor"))

    parts = [
        rows(raw.agg(F.count("extra").alias("n")), "columna_extra", F.lit("no_nulos"), F.col("n")),
        rows(
            quality.stray_column_values(raw).agg(F.sort_array(F.collect_list("v")).alias("v")),
            "columna_extra",
            F.lit("valores"),
            F.array_join("v", " | "),
        ),
        rows(quality.value_counts(raw, "provincia"), "provincia_valores", F.coalesce("valor", F.lit("<nulo>")), F.col("veces")),
    ]
    breakdown = quality.invalid_province_breakdown(raw)
    for c in ("total_filas", "cero", "zona_no_delimitada", "nulo", "total_a_eliminar"):
        parts.append(rows(breakdown, "provincia_invalida", F.lit(c), F.col(c)))
    parts.append(
        rows(quality.distinct_counts(raw, tables.EXPORT_NAMES), "distintos", F.col("columna"), F.col("distintos"))
    )
    exact = search.find_place_exact(raw, province, canton, parish)
    parts.append(rows(exact.agg(F.count(F.lit(1)).alias("n")), "busqueda_exacta", F.lit(f"{province} / {canton} / {parish}"), F.col("n")))
    fallback = search.lookup_with_fallback(raw, province, canton, parish)
    parts.append(
        rows(fallback.groupBy("nivel").agg(F.count(F.lit(1)).alias("n")), "busqueda_con_respaldo", F.col("nivel"), F.col("n"))
    )
    found = search.search_catalog(catalog, search.split_terms(parish)[0] if search.split_terms(parish) else parish, "regex")
    parts.append(rows(found.agg(F.count(F.lit(1)).alias("n")), "catalogo_parroquia", F.lit(parish), F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnose_file(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """Investigate one raw export (default: the chosen export with most rows)."""
    raw = tables.raw_calls(spark, tables_dir)
    if source_file is None:
        chosen = exports.select_input_files(tables.export_files(spark, tables_dir))
        counts = exports.calls_of_files(raw, chosen).groupBy("source_file").count()
        source_file = counts.orderBy(F.desc("count"), "source_file").first()[0]
    rows = raw.where(F.col("source_file") == source_file)
    place = (
        rows.where(F.col("provincia").isNotNull() & F.col("Canton").isNotNull() & F.col("Parroquia").isNotNull())
        .groupBy("provincia", "Canton", "Parroquia")
        .count()
        .orderBy(F.desc("count"), "provincia", "Canton", "Parroquia")
        .first()
    )
    province, canton, parish = (place[0], place[1], place[2]) if place else ("", "", "")
    root = run_dir(spark, "diagnose")
    findings = diagnose(rows, tables.parish_catalog(spark, tables_dir), province, canton, parish)
    sinks.write_parquet(findings.select(F.lit(source_file).alias("archivo"), "*"), root)
    return spark.read.parquet(root)
