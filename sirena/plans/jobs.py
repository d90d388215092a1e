"""Named jobs over a data set folder: ``job(spark, tables_dir) -> DataFrame``.

Each function reads the landed tables of ``tables_dir`` (see
``sirena.sources.tables``) and returns the job's result as a lazy DataFrame.
Jobs over the clean fact build it as a plan from the raw tables, so Spark
prunes columns and pushes filters all the way to the scan; jobs that must
leave files behind write them under the session's shared work folder
(``sirena.session.work_dir``) and return what they wrote, read back.
Parameters have the defaults a dashboard user starts from and can be passed
as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirena.functions.codes import lenient_int, strict_int, strip_float_suffix
from sirena.functions.dates import parse_call_date
from sirena.functions.text import norm, norm_province
from sirena.operators import catalog as cat
from sirena.operators import incidents, marts, quality, reports, search
from sirena.operators.cleaning import as_clean_table, clean_calls, province_filter_counts
from sirena.plans import geocode as geo
from sirena.session import run_dir
from sirena.sources import exports, sinks, tables

RAW_COLUMNS = tables.EXPORT_NAMES
RAW_WITH_SOURCE = RAW_COLUMNS + ("source_file",)


def read_inputs(spark: SparkSession, tables_dir: str) -> geo.Inputs:
    return geo.Inputs(
        calls=tables.raw_calls(spark, tables_dir),
        listing=tables.export_files(spark, tables_dir),
        catalog=tables.parish_catalog(spark, tables_dir),
    )


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.fact(read_inputs(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_calls(tables.raw_calls(spark, tables_dir))


# ---------------------------------------------------------------------------
# Scans and the raw call frame
# ---------------------------------------------------------------------------


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed call row plus ``archivo_origen``, the plain file name."""
    landed = tables.incident_calls(spark, tables_dir)
    return landed.select(*tables.LANDED_COLUMNS, exports.base_name(F.col("source_file")).alias("archivo_origen"))


def select_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports chosen for processing (name patterns, year folders, no earlier outputs)."""
    return exports.select_input_files(tables.export_files(spark, tables_dir))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen exports with their sizes and the total size."""
    return exports.file_manifest(tables.export_files(spark, tables_dir))


def isolate_bad_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every chosen export: accepted, or rejected with the reason.

    The statuses and the number of files of each are written side by side.
    """
    root = run_dir(spark, "file-status")
    status = exports.file_status(tables.export_files(spark, tables_dir), tables.parish_catalog(spark, tables_dir))
    sinks.write_parquet(status, f"{root}/file_status")
    written = spark.read.parquet(f"{root}/file_status")
    sinks.write_parquet(exports.status_counts(written), f"{root}/file_status_reports/counts")
    return written


def load_catalog_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All catalogue editions: ``catalog_year`` plus the six required columns, as stored."""
    return cat.catalog_editions(tables.parish_catalog(spark, tables_dir))


# ---------------------------------------------------------------------------
# Cleaning and the catalogue
# ---------------------------------------------------------------------------


def clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw calls with normalized names and codes, rows without a province dropped.

    Rows before and after, and those removed, are written beside the table.
    """
    root = run_dir(spark, "clean")
    sinks.write_parquet(as_clean_table(_cleaned(spark, tables_dir)), f"{root}/calls")
    sinks.write_parquet(province_filter(spark, tables_dir), f"{root}/calls_reports/filter_counts")
    return spark.read.parquet(f"{root}/calls")


def province_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the province filter, and how many were removed."""
    return province_filter_counts(tables.raw_calls(spark, tables_dir))


def prepare_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parish codes per edition with official and normalized names."""
    return cat.prepare_catalog(tables.parish_catalog(spark, tables_dir))


def normalize_place_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw spelling of province, canton and parish with its normalized form."""
    raw = tables.raw_calls(spark, tables_dir)
    pairs = raw.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in ("provincia", "Canton", "Parroquia")]
            )
        ).alias("p")
    ).select("p.columna", "p.valor")
    distinct = pairs.where(F.col("valor").isNotNull()).distinct()
    normalized = F.when(F.col("columna") == "provincia", norm_province("valor")).otherwise(norm("valor"))
    return distinct.select("columna", "valor", normalized.alias("normalizado"))


def clean_parish_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw parish code with its cleaned text and six-character key."""
    return cat.raw_code_mapping(tables.raw_calls(spark, tables_dir))


def legacy_code_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer readings of raw codes as older stages produced them (no NULL tokens)."""
    landed = tables.incident_calls(spark, tables_dir)
    values = landed.select(F.trim("cod_parroquia").alias("valor")).dropna().distinct()
    return values.select(
        "valor",
        strip_float_suffix(F.col("valor")).alias("sin_sufijo"),
        strict_int(F.col("valor")).alias("estricto"),
        lenient_int(F.col("valor")).alias("flexible"),
    )


def parse_call_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw date text with its parsed time (day first; invalid NULL)."""
    raw = tables.raw_calls(spark, tables_dir)
    values = raw.select(F.col("Fecha").alias("valor")).where(F.col("valor").isNotNull()).distinct()
    return values.select("valor", parse_call_date(F.col("valor")).alias("fecha"))


def catalog_columns_without_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition, the catalogue columns that contain no NULL."""
    columns = ("dpa_provin", "dpa_despro", "dpa_canton", "dpa_descan", "dpa_parroq", "dpa_despar", "dpa_zona")
    return cat.columns_without_nulls(tables.parish_catalog(spark, tables_dir), columns)


def _edition(catalog: DataFrame, edition: int | None) -> int:
    if edition is not None:
        return edition
    first = cat.earliest_edition(catalog)
    if first is None:
        raise ValueError("the catalogue has no edition")
    return int(first)


def orphan_codes(spark: SparkSession, tables_dir: str, edition: int | None = None) -> DataFrame:
    """Numeric call codes absent from an edition (default the earliest), with counts."""
    catalog = tables.parish_catalog(spark, tables_dir)
    codes = cat.clean_call_codes(_cleaned(spark, tables_dir))
    return cat.orphan_codes(codes, catalog, _edition(catalog, edition))


def codes_not_in_catalog(spark: SparkSession, tables_dir: str, edition: int | None = None) -> DataFrame:
    """Distinct cleaned call codes an edition (default the earliest) does not list."""
    catalog = tables.parish_catalog(spark, tables_dir)
    codes = cat.clean_call_codes(_cleaned(spark, tables_dir))
    return cat.codes_not_in_catalog(codes, catalog, _edition(catalog, edition))


# ---------------------------------------------------------------------------
# Geocoding and the fact
# ---------------------------------------------------------------------------


def geocoded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoded rows of every accepted export, as a plan (nothing written)."""
    return geo.geocode(read_inputs(spark, tables_dir))


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean fact as a plan (nothing written)."""
    return _fact(spark, tables_dir)


def geocode_single_file(
    spark: SparkSession, tables_dir: str, source_file: str | None = None, edition: int | None = None
) -> DataFrame:
    """One export geocoded against one edition (defaults: first listed export, earliest edition)."""
    calls = tables.raw_calls(spark, tables_dir)
    catalog = tables.parish_catalog(spark, tables_dir)
    if source_file is None:
        first = exports.select_input_files(tables.export_files(spark, tables_dir)).agg(F.min("file_path")).first()
        source_file = first[0]
    return geo.geocode_file(calls, catalog, source_file, _edition(catalog, edition))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of accepted files that do not reach the fact, with the reason."""
    return geo.rejected_rows(replace(read_inputs(spark, tables_dir), calls=tables.incident_calls(spark, tables_dir)))


def monthly_province_counts_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid incidents per province per month straight from the raw tables, written and read back."""
    path = f"{run_dir(spark, 'monthly-series')}/conteos_mes_provincia"
    sinks.write_parquet(marts.count_by_month_province(_fact(spark, tables_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Marts and reports
# ---------------------------------------------------------------------------


def count_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per calendar year and month."""
    return marts.count_by_year_month(_fact(spark, tables_dir))


def count_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per weekday, Monday 0."""
    return marts.count_by_weekday(_fact(spark, tables_dir))


def count_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per province, largest first."""
    return marts.count_by_province(_fact(spark, tables_dir))


def count_by_month_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of clean incidents per province."""
    return marts.count_by_month_province(_fact(spark, tables_dir))


def count_by_canton(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per canton within its province."""
    return marts.count_by_canton(_fact(spark, tables_dir))


def count_by_year_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per year and responding service."""
    return marts.count_by_year_service(_fact(spark, tables_dir))


def rank_parishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parishes ranked by clean incidents, each with its province."""
    return marts.rank_parishes(_fact(spark, tables_dir))


def dataset_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary record of the fact."""
    return marts.dataset_metadata(_fact(spark, tables_dir))


def calendar_enriched_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with year, month, hour, weekday and month label of each call."""
    return marts.with_calendar(_fact(spark, tables_dir))


def pivot_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year x month matrix of clean incidents for the heat map."""
    return reports.pivot_year_month(count_by_year_month(spark, tables_dir))


def peak_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday with the most clean incidents."""
    return reports.peak_weekday(count_by_weekday(spark, tables_dir))


def peak_and_trough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest and the quietest year-month."""
    return reports.peak_and_trough_month(count_by_year_month(spark, tables_dir))


def mean_monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clean incidents per observed month."""
    return reports.mean_monthly_count(count_by_year_month(spark, tables_dir))


def top_province_series(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Monthly series of the ``k`` provinces with the most clean incidents."""
    fact = _fact(spark, tables_dir)
    return reports.top_province_series(marts.count_by_month_province(fact), marts.count_by_province(fact), k)


def selected_province_series(
    spark: SparkSession, tables_dir: str, provinces: Sequence[str] | None = None
) -> DataFrame:
    """Monthly series restricted to a list of provinces (default: the two busiest)."""
    fact = _fact(spark, tables_dir)
    if provinces is None:
        top = reports.top_provinces(marts.count_by_province(fact), 2).collect()
        provinces = [r[0] for r in top]
    return reports.selected_province_series(marts.count_by_month_province(fact), provinces)


def top_parishes(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` parishes with the most clean incidents, labelled with their province."""
    if not 1 <= n:
        raise ValueError("n must be positive")
    return reports.top_parishes(marts.parish_counts(_fact(spark, tables_dir)), n)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures of the reporting page in one row, from marts counted in one scan."""
    path = f"{run_dir(spark, 'kpis')}/marts"
    sinks.write_parquet(marts.all_marts(_fact(spark, tables_dir)), path)
    counts = spark.read.parquet(path)
    ym = marts.mart_table(counts, "ano_mes").withColumnsRenamed({"Año": "Ano"})
    metadata = marts.metadata_from_marts(counts).select(
        "*", F.array_min("anos").alias("primer_ano"), F.array_max("anos").alias("ultimo_ano")
    )
    return reports.dashboard_kpis(
        metadata,
        reports.peak_weekday(marts.mart_table(counts, "dia_semana")),
        reports.peak_and_trough_month(ym),
        reports.mean_monthly_count(ym),
    )


def preview_rows(
    spark: SparkSession, tables_dir: str, n: int = 5, columns: Sequence[str] | None = None
) -> DataFrame:
    """First ``n`` fact rows in a stated order, with chosen columns and positions."""
    from sirena.operators.ordering import numbered_head

    if n not in (5, 10, 20):
        raise ValueError("n must be 5, 10 or 20")
    fact = _fact(spark, tables_dir)
    order = [F.asc_nulls_last(c) for c in geo.FACT_COLUMNS]
    head = numbered_head(fact, order, n)
    keep = list(columns) if columns is not None else list(geo.FACT_COLUMNS)
    return head.select(F.col("posicion").cast("int").alias("posicion"), *keep)


# ---------------------------------------------------------------------------
# Coverage and quality
# ---------------------------------------------------------------------------


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many geocoded calls found a catalogue code, with percentages."""
    return quality.coverage(geocoded_rows(spark, tables_dir))


def coverage_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match coverage per accepted file, empty files included."""
    inputs = read_inputs(spark, tables_dir)
    return quality.coverage_by_file(geo.geocode(inputs), geo.coverage_inputs(inputs))


def coverage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match coverage per year plus a grand total."""
    return quality.coverage_rollup(coverage_by_file(spark, tables_dir))


def consolidation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and in total: files merged, rows and coverage."""
    return quality.consolidation_summary(geocoded_rows(spark, tables_dir))


def count_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded rows contributed by each source file."""
    return quality.rows_per_source(geocoded_rows(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest valid call time per year."""
    return quality.date_range(geocoded_rows(spark, tables_dir))


def unmatched_places(spark: SparkSession, tables_dir: str, limit: int = 300) -> DataFrame:
    """Up to ``limit`` distinct unmatched places for manual review."""
    return quality.unmatched_places(geocoded_rows(spark, tables_dir), limit)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw call column."""
    return quality.null_profile(tables.raw_calls(spark, tables_dir), RAW_COLUMNS)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL values per raw call column."""
    return quality.distinct_counts(tables.raw_calls(spark, tables_dir), RAW_COLUMNS)


def value_counts_with_nulls(spark: SparkSession, tables_dir: str, column: str = "provincia") -> DataFrame:
    """Frequency table of one raw column, NULL included."""
    if column not in RAW_COLUMNS:
        raise ValueError(f"column must be one of {RAW_COLUMNS}")
    return quality.value_counts(tables.raw_calls(spark, tables_dir), column)


def invalid_province_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an unusable province, by reason and in total."""
    return quality.invalid_province_breakdown(tables.raw_calls(spark, tables_dir))


def invalid_province_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose province is ``0``, the undelimited zone or missing."""
    return quality.invalid_province_rows(tables.raw_calls(spark, tables_dir))


def province_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned provinces outside the official list, counted per value."""
    return quality.domain_violations(_cleaned(spark, tables_dir), tables.province_list(spark, tables_dir))


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned calls whose duplicate key repeats, with the size of their group."""
    return as_clean_table(quality.flag_duplicates(_cleaned(spark, tables_dir)), extra=("veces",))


def codes_all_end_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen file: whether every parish code carries a float ``.0`` suffix."""
    files = exports.select_input_files(tables.export_files(spark, tables_dir))
    return quality.codes_all_end_with(tables.raw_calls(spark, tables_dir), files)


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: missing and unreadable call dates."""
    listing = tables.export_files(spark, tables_dir)
    accepted = exports.accepted_files(listing, tables.parish_catalog(spark, tables_dir))
    rows = exports.calls_of_files(tables.raw_calls(spark, tables_dir), accepted)
    return quality.date_parse_failures(rows)


def stray_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the unnamed eighth column is filled, and its smallest values."""
    listing = tables.export_files(spark, tables_dir)
    chosen = exports.select_input_files(listing).join(listing.select("file_path", "header"), "file_path")
    with_blank = chosen.where(F.exists(exports.clean_header(F.col("header")), lambda h: h == "")).agg(
        F.count(F.lit(1)).alias("n")
    )
    raw = tables.raw_calls(spark, tables_dir)
    filled = raw.agg(F.count("extra").alias("n"))
    values = quality.stray_column_values(raw).agg(F.sort_array(F.collect_list("v")).alias("v"))
    base = filled.select(F.col("n").cast("bigint").alias("no_nulos"))
    return base.select(
        with_blank.select("n").scalar().cast("bigint").alias("archivos_con_columna"),
        "no_nulos",
        F.coalesce(values.select("v").scalar(), F.array().cast("array<string>")).alias("valores"),
    )


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, NULLs, minimum, quartiles and maximum of every fact column."""
    return quality.describe_table(_fact(spark, tables_dir))


def shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts and each fact column's name, type and non-NULL count."""
    return quality.shape_profile(_fact(spark, tables_dir))


# ---------------------------------------------------------------------------
# Searches
# ---------------------------------------------------------------------------


def _busiest_place(spark: SparkSession, tables_dir: str) -> tuple[str, str, str]:
    raw = tables.raw_calls(spark, tables_dir)
    row = (
        raw.where(F.col("provincia").isNotNull() & F.col("Canton").isNotNull() & F.col("Parroquia").isNotNull())
        .groupBy("provincia", "Canton", "Parroquia")
        .count()
        .orderBy(F.desc("count"), "provincia", "Canton", "Parroquia")
        .first()
    )
    return row[0], row[1], row[2]


def find_place_exact(
    spark: SparkSession, tables_dir: str, province: str | None = None, canton: str | None = None, parish: str | None = None
) -> DataFrame:
    """Raw calls at one named place, ignoring case (default: the busiest raw spelling)."""
    if province is None or canton is None or parish is None:
        province, canton, parish = _busiest_place(spark, tables_dir)
    return search.find_place_exact(tables.raw_calls(spark, tables_dir), province, canton, parish).select(*RAW_WITH_SOURCE)


def find_place_terms(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = ("san", "jesus"), column: str = "Parroquia"
) -> DataFrame:
    """Raw calls whose column contains every term, ignoring case."""
    return search.find_place_terms(tables.raw_calls(spark, tables_dir), list(terms), column).select(*RAW_WITH_SOURCE)


def place_lookup_with_fallback(
    spark: SparkSession, tables_dir: str, province: str | None = None, canton: str | None = None, parish: str | None = None
) -> DataFrame:
    """Exact place lookup, falling back to a parish-term search when nothing matches."""
    if province is None or canton is None or parish is None:
        province, canton, parish = _busiest_place(spark, tables_dir)
    raw = tables.raw_calls(spark, tables_dir).select(*RAW_WITH_SOURCE)
    return search.lookup_with_fallback(raw, province, canton, parish)


def search_catalog_names(
    spark: SparkSession, tables_dir: str, text: str = "^san ", mode: str = "regex", column: str = "dpa_despar"
) -> DataFrame:
    """Catalogue rows whose normalized name matches a pattern or equals a name."""
    return search.search_catalog(tables.parish_catalog(spark, tables_dir), text, mode, column)


__all__ = [n for n in dir() if not n.startswith("_")]


# ---------------------------------------------------------------------------
# Incidents and unusual days
# ---------------------------------------------------------------------------


def group_calls_into_incidents(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Calls that report the same emergency, grouped, so that incidents can be counted."""
    return incidents.group_calls(_fact(spark, tables_dir), gap_minutes)


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a province has far more or fewer calls than on the same weekday around them."""
    return incidents.unusual_days(_fact(spark, tables_dir), tables.province_list(spark, tables_dir))
