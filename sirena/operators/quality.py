"""Data-quality checks over raw, cleaned and geocoded calls.

Each check is one aggregate pass (``count_if`` and friends evaluated side by
side), so profiling a table costs one scan however many figures it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirena.functions.dates import parse_call_date, timestamp_text
from sirena.functions.formatting import percent
from sirena.functions.text import norm
from sirena.operators.ordering import numbered_head, running_totals
from sirena.session import ensure_checkpoint_dir
from sirena.sources.exports import bounded_broadcast

UNDELIMITED_ZONE = "ZONA NO DELIMITADA"

# Columns whose repetition marks a call as a likely duplicate; province and
# file are deliberately not part of it.
DUPLICATE_KEY = ("Fecha", "Canton", "Parroquia", "Cod_Parroquia", "Servicio", "Subtipo")


def _unpivot(one_row: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    return one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").alias(value)) for c in columns])
        ).alias("s")
    ).select(f"s.{name}", f"s.{value}")


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(columna, nulos)``: NULL count per column, one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, columns, "columna", "nulos")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(columna, distintos)``: exact distinct non-NULL values per column."""
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return _unpivot(counts, columns, "columna", "distintos")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(valor, veces)`` with NULL as a value of its own; most frequent first."""
    return (
        df.groupBy(F.col(column).alias("valor"))
        .agg(F.count(F.lit(1)).alias("veces"))
        .orderBy(F.desc("veces"), F.asc_nulls_last("valor"))
    )


def _province_reasons(province: Column) -> tuple[Column, Column, Column]:
    zero = F.coalesce(province == "0", F.lit(False))
    zone = F.coalesce(F.upper(province) == UNDELIMITED_ZONE, F.lit(False))
    missing = province.isNull()
    return zero, zone, missing


def invalid_province_breakdown(raw: DataFrame) -> DataFrame:
    """Rows with an unusable raw province by reason and in total (untrimmed text)."""
    zero, zone, missing = _province_reasons(F.col("provincia"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_filas"),
        F.count_if(zero).alias("cero"),
        F.count_if(zone).alias("zona_no_delimitada"),
        F.count_if(missing).alias("nulo"),
        F.count_if(zero | zone | missing).alias("total_a_eliminar"),
    )


def invalid_province_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose province is ``0``, the undelimited zone or missing."""
    zero, zone, missing = _province_reasons(F.col("provincia"))
    return raw.where(zero | zone | missing).select(
        "source_file", "provincia", "Canton", "Parroquia", "Cod_Parroquia"
    )


def flag_duplicates(cleaned: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Rows whose key occurs two or more times, each with ``veces``, its group size.

    NULLs compare equal.  Key counts are computed with a partial aggregate
    (a hot key costs one row per map task, not one task for all its rows)
    and joined back with null-safe equality.  The planner chooses the join at
    run time and splits a hot key.  Absent key columns are ignored.
    """
    present = [k for k in keys if k in cleaned.columns]
    repeated = (
        cleaned.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(present)])
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
    )
    cond = None
    for i, k in enumerate(present):
        c = cleaned[k].eqNullSafe(repeated[f"_k{i}"])
        cond = c if cond is None else cond & c
    joined = cleaned.join(repeated, cond, "inner")
    return joined.select(*[cleaned[c] for c in cleaned.columns], repeated["veces"])


def domain_violations(
    cleaned: DataFrame, official: DataFrame, name_column: str = "prov_name", column: str = "provincia"
) -> DataFrame:
    """``(provincia, veces)`` for values outside the official list (both normalized).

    The official list is tiny (one row per province) and broadcast.
    """
    allowed = F.broadcast(official.select(norm(F.col(name_column)).alias("_official")).distinct())
    bad = cleaned.join(allowed, cleaned[column] == allowed["_official"], "left_anti")
    return bad.groupBy(F.col(column).alias("provincia")).agg(F.count(F.lit(1)).alias("veces"))


def coverage(geocoded: DataFrame, key: str = "DPA_PARROQ") -> DataFrame:
    """Overall match coverage: totals and success/failure percentages."""
    agg = geocoded.agg(
        F.count(F.lit(1)).alias("total_registros"), F.count(F.col(key)).alias("georreferenciados")
    )
    return agg.select(
        "total_registros",
        "georreferenciados",
        (F.col("total_registros") - F.col("georreferenciados")).alias("sin_georreferenciar"),
        percent("georreferenciados", "total_registros").alias("porcentaje_exito"),
        percent(F.col("total_registros") - F.col("georreferenciados"), "total_registros").alias(
            "porcentaje_fallo"
        ),
    )


def coverage_by_file(geocoded: DataFrame, accepted: DataFrame) -> DataFrame:
    """Coverage per accepted file, empty files included with 0%.

    ``accepted`` has ``file_path, catalog_year, archivo``.  The geocoded rows
    are aggregated per file first; the accepted list is the preserved side
    of the join so files without rows remain.
    """
    per_file = geocoded.groupBy(
        F.col("catalog_year").alias("_y"), F.col("archivo_origen").alias("_a")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.col("DPA_PARROQ")).alias("_m"),
    )
    files = accepted.select("catalog_year", "archivo")
    joined = files.join(
        per_file,
        (files["catalog_year"] == per_file["_y"]) & (files["archivo"] == per_file["_a"]),
        "left",
    )
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    matched = F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("catalog_year").cast("string").alias("ano"),
        F.col("archivo"),
        total.alias("total_registros"),
        matched.alias("georreferenciados"),
        (total - matched).alias("sin_georreferenciar"),
        percent(matched, total).alias("porcentaje_exito"),
    )


def coverage_rollup(per_file: DataFrame) -> DataFrame:
    """Per-year sums of ``coverage_by_file`` plus a ``TOTAL`` row (ratios of sums)."""
    agg = per_file.rollup("ano").agg(
        F.sum("total_registros").alias("t"),
        F.sum("georreferenciados").alias("m"),
        F.sum("sin_georreferenciar").alias("u"),
        F.grouping("ano").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("ano")).alias("ano"),
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("total_registros"),
        F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("georreferenciados"),
        F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("sin_georreferenciar"),
        percent(F.coalesce(F.col("m"), F.lit(0)), F.coalesce(F.col("t"), F.lit(0))).alias("porcentaje_exito"),
    )


def consolidation_summary(geocoded: DataFrame) -> DataFrame:
    """Per year and in total: files merged, rows, coverage."""
    agg = geocoded.rollup("catalog_year").agg(
        F.count_distinct("archivo_origen").alias("archivos"),
        F.count(F.lit(1)).alias("t"),
        F.count(F.col("DPA_PARROQ")).alias("m"),
        F.grouping("catalog_year").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("catalog_year").cast("string")).alias("ano"),
        F.col("archivos").cast("bigint").alias("archivos"),
        F.col("t").cast("bigint").alias("total_registros"),
        F.col("m").cast("bigint").alias("georreferenciados"),
        (F.col("t") - F.col("m")).cast("bigint").alias("sin_georreferenciar"),
        percent("m", "t").alias("porcentaje_exito"),
    )


def rows_per_source(geocoded: DataFrame) -> DataFrame:
    """``(catalog_year, archivo_origen, cantidad)`` ordered by file name."""
    return (
        geocoded.groupBy("catalog_year", "archivo_origen")
        .agg(F.count(F.lit(1)).alias("cantidad"))
        .orderBy("archivo_origen", "catalog_year")
    )


def date_range(geocoded: DataFrame) -> DataFrame:
    """Earliest and latest valid ``Fecha`` per ``catalog_year``."""
    return geocoded.groupBy("catalog_year").agg(
        F.min("Fecha").alias("fecha_min"), F.max("Fecha").alias("fecha_max")
    )


def unmatched_places(geocoded: DataFrame, limit: int = 300) -> DataFrame:
    """Up to ``limit`` distinct unmatched ``(prov_norm, canton_norm, parr_norm)``.

    Sorted ascending with NULLs last; positions from 1.  The distinct runs
    distributed and the head is a top-k, so no task sees more than ``limit``
    rows after the shuffle.
    """
    triples = (
        geocoded.where(F.col("DPA_PARROQ").isNull())
        .select("prov_norm", "canton_norm", "parr_norm")
        .distinct()
    )
    order = [F.asc_nulls_last(c) for c in ("prov_norm", "canton_norm", "parr_norm")]
    head = numbered_head(triples, order, limit)
    return head.select(F.col("posicion").cast("int").alias("posicion"), "prov_norm", "canton_norm", "parr_norm")


def codes_all_end_with(raw: DataFrame, files: DataFrame, suffix: str = ".0") -> DataFrame:
    """Per chosen file with rows: non-NULL code count and whether all end in ``suffix``.

    True also when a file has no non-NULL code.
    """
    code = F.col("Cod_Parroquia")
    chosen = bounded_broadcast(files.select(F.col("file_path").alias("_f")), 200_000)
    rows = raw.join(chosen, raw["source_file"] == chosen["_f"], "left_semi")
    return rows.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(code).alias("codigos"),
        F.coalesce(F.bool_and(F.when(code.isNotNull(), code.endswith(suffix))), F.lit(True)).alias(
            "todos_terminan"
        ),
    )


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Per file: rows, missing dates, unreadable dates and the unreadable share."""
    fecha = F.col("Fecha")
    bad = fecha.isNotNull() & parse_call_date(fecha).isNull()
    agg = raw.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(fecha.isNull()).alias("fecha_nula"),
        F.count_if(bad).alias("fecha_invalida"),
    )
    return agg.withColumn("porcentaje_invalida", percent("fecha_invalida", "filas"))


def stray_column_values(raw: DataFrame, column: str = "extra", n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct non-NULL values of ``column`` (a top-k)."""
    return (
        raw.select(F.col(column).alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .orderBy("v")
        .limit(n)
    )


DESCRIBE_STATS = ("count", "null_count", "min", "25%", "50%", "75%", "max")


def describe_table(df: DataFrame) -> DataFrame:
    """Per column: count, NULL count, minimum, exact quartiles and maximum as text.

    Values are compared as text in code-point order, timestamps by time
    (their ``yyyy-MM-dd HH:mm:ss`` text sorts the same way).  The q quartile
    is the smallest value with at least ``q * count`` values not above it.
    All columns are stacked into ``(columna, valor)``, counted per distinct
    value (a partial aggregate), and positioned with distributed running
    totals; no column is ever gathered into one task.
    """
    cols = df.columns
    as_text = []
    for c, t in df.dtypes:
        v = F.col(f"`{c}`")
        as_text.append(timestamp_text(v) if t.startswith("timestamp") else v.cast("string"))
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("columna"), v.alias("valor")) for c, v in zip(cols, as_text)])
        ).alias("s")
    ).select("s.columna", "s.valor")
    ensure_checkpoint_dir(df.sparkSession)
    # Totals and positions both read the counts: the table itself is read once.
    per_value = stacked.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    totals = names.join(per_value, "columna", "left").groupBy("columna").agg(
        F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))).alias("cnt"),
        F.sum(F.when(F.col("valor").isNull(), F.col("n"))).alias("nulls"),
    )
    values = per_value.where(F.col("valor").isNotNull())
    positioned = running_totals(values, [F.col("columna"), F.col("valor")], weight=F.col("n"))
    starts = positioned.groupBy("columna").agg(F.min(F.col("_end") - F.col("n")).alias("_base"))
    stats = totals.join(starts, "columna", "left")
    targets = stats.select(
        "columna",
        "_base",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stat"), k.alias("k"))
                    for name, k in (
                        ("min", F.lit(1)),
                        ("25%", F.greatest(F.lit(1), F.ceil(F.col("cnt") * 0.25))),
                        ("50%", F.greatest(F.lit(1), F.ceil(F.col("cnt") * 0.5))),
                        ("75%", F.greatest(F.lit(1), F.ceil(F.col("cnt") * 0.75))),
                        ("max", F.col("cnt")),
                    )
                ]
            )
        ).alias("t"),
    ).where(F.col("cnt").isNotNull() & (F.col("cnt") > 0))
    targets = F.broadcast(targets.select("columna", "_base", "t.stat", F.col("t.k").cast("bigint").alias("k")))
    hit = positioned.join(targets, "columna").where(
        (F.col("_end") - F.col("n") - F.col("_base") < F.col("k")) & (F.col("k") <= F.col("_end") - F.col("_base"))
    )
    order_stats = hit.select("columna", F.col("stat").alias("estadistico"), "valor")
    counts = stats.select(
        "columna",
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("estadistico"), F.coalesce(F.col("cnt"), F.lit(0)).cast("string").alias("valor")),
                F.struct(F.lit("null_count").alias("estadistico"), F.coalesce(F.col("nulls"), F.lit(0)).cast("string").alias("valor")),
            )
        ).alias("e"),
    ).select("columna", "e.estadistico", "e.valor")
    # Columns without any non-NULL value still get their five order statistics, as NULL.
    empty = stats.where(F.coalesce(F.col("cnt"), F.lit(0)) == 0).select(
        "columna",
        F.explode(F.array(*[F.lit(s) for s in ("min", "25%", "50%", "75%", "max")])).alias("estadistico"),
        F.lit(None).cast("string").alias("valor"),
    )
    return counts.unionByName(order_stats).unionByName(empty)


def shape_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, type, non-NULL count, rows, columns."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("posicion"),
            F.lit(c).alias("columna"),
            F.lit(t).alias("tipo"),
            F.col(f"_nn{i}").alias("no_nulos"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        F.col("e.posicion").cast("int").alias("posicion"),
        "e.columna",
        "e.tipo",
        F.col("e.no_nulos").cast("bigint").alias("no_nulos"),
        F.col("_rows").cast("bigint").alias("filas"),
        F.lit(len(cols)).cast("int").alias("columnas"),
    )
