"""Reports behind the dashboard, computed from the marts.

Marts are small (one row per month, weekday, province or parish), so these
steps are cheap; they are still plain DataFrame plans, so a report can be
computed straight from the fact and Spark will aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.functions.dates import MONTH_ABBREVIATIONS, month_abbreviation, weekday_name
from sirena.functions.formatting import period_label, place_label, thousands
from sirena.operators.marts import parish_order
from sirena.operators.ordering import numbered_head


def pivot_year_month(year_month: DataFrame) -> DataFrame:
    """Year x month matrix ``(Ano, Ene..Dic)``, empty months 0, all twelve columns.

    The month values are given to ``pivot`` so Spark needs no extra pass to
    find them and every column exists even for unseen months.
    """
    months = list(range(1, 13))
    wide = year_month.groupBy("Ano").pivot("Mes", months).agg(F.sum("Cantidad"))
    return wide.select(
        F.col("Ano").cast("int").alias("Ano"),
        *[
            F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(MONTH_ABBREVIATIONS[m - 1])
            for m in months
        ],
    )


def peak_weekday(weekday_counts: DataFrame) -> DataFrame:
    """The busiest weekday ``(DiaSemana, Dia, Cantidad)``; ties to the smallest day."""
    top = weekday_counts.orderBy(F.desc("Cantidad"), F.asc("DiaSemana")).limit(1)
    return top.select(
        F.col("DiaSemana").cast("int").alias("DiaSemana"),
        weekday_name("DiaSemana").alias("Dia"),
        "Cantidad",
    )


def peak_and_trough_month(year_month: DataFrame) -> DataFrame:
    """Busiest (``pico``) and quietest (``minimo``) observed year-month.

    One aggregate: the minimum of ``(-count, year, month)`` is the peak and
    the minimum of ``(count, year, month)`` the trough, both breaking ties by
    the earliest month.
    """
    ext = year_month.agg(
        F.min(F.struct((-F.col("Cantidad")).alias("k"), "Ano", "Mes", "Cantidad")).alias("pico"),
        F.min(F.struct(F.col("Cantidad").alias("k"), "Ano", "Mes", "Cantidad")).alias("minimo"),
    )
    rows = ext.select(
        F.explode(
            F.array(
                F.struct(F.lit("pico").alias("tipo"), F.col("pico").alias("v")),
                F.struct(F.lit("minimo").alias("tipo"), F.col("minimo").alias("v")),
            )
        ).alias("e")
    ).where(F.col("e.v").isNotNull())
    return rows.select(
        F.col("e.tipo").alias("tipo"),
        F.col("e.v.Ano").cast("int").alias("Ano"),
        F.col("e.v.Mes").cast("int").alias("Mes"),
        F.concat(month_abbreviation(F.col("e.v.Mes")), F.lit(" "), F.col("e.v.Ano").cast("string")).alias(
            "etiqueta"
        ),
        F.col("e.v.Cantidad").alias("Cantidad"),
    )


def mean_monthly_count(year_month: DataFrame) -> DataFrame:
    """``(meses, promedio_mensual)`` over observed months only."""
    return year_month.agg(
        F.count(F.lit(1)).alias("meses"),
        F.avg(F.col("Cantidad").cast("double")).alias("promedio_mensual"),
    )


def top_provinces(province_counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` provinces by count, ties by name."""
    return province_counts.orderBy(F.desc("Cantidad"), F.asc("Provincia")).limit(max(k, 0)).select(
        F.col("Provincia").alias("provincia")
    )


def top_province_series(series: DataFrame, province_counts: DataFrame, k: int = 5) -> DataFrame:
    """Rows of the monthly series whose province is among the top ``k``.

    The top list has at most ``k`` rows, so the semi-join broadcasts it.
    """
    top = F.broadcast(top_provinces(province_counts, k))
    return series.join(top, "provincia", "left_semi").select("Ano_Mes", "provincia", "Cantidad")


def selected_province_series(series: DataFrame, provinces: Sequence[str]) -> DataFrame:
    """Rows of the monthly series for the given (already normalized) provinces."""
    chosen = sorted(set(provinces))
    if not chosen:
        return series.where(F.lit(False))
    return series.where(F.col("provincia").isin(*chosen))


def top_parishes(parish_counts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest parishes with positions and a ``parish (province)`` label."""
    head = numbered_head(parish_counts, parish_order(), n)
    return head.select(
        F.col("posicion").cast("int").alias("posicion"),
        "Parroquia",
        "provincia",
        "Cantidad",
        place_label("Parroquia", "provincia").alias("Etiqueta"),
    )


def dashboard_kpis(
    metadata: DataFrame,
    peak_day: DataFrame,
    peaks: DataFrame,
    mean: DataFrame,
) -> DataFrame:
    """The headline row of the reporting page.

    Each input is a one-row (or two-row) report; they are combined with
    scalar subqueries, so no join is needed.
    """
    mes_pico = peaks.where(F.col("tipo") == "pico").select("etiqueta").scalar()
    mes_minimo = peaks.where(F.col("tipo") == "minimo").select("etiqueta").scalar()
    dia = peak_day.select("Dia").scalar()
    promedio = mean.select("promedio_mensual").scalar()
    return metadata.select(
        "total_registros",
        thousands("total_registros").alias("total_texto"),
        period_label("primer_ano", "ultimo_ano").alias("periodo"),
        "provincias",
        "servicios",
        dia.alias("dia_pico"),
        mes_pico.alias("mes_pico"),
        mes_minimo.alias("mes_minimo"),
        promedio.alias("promedio_mensual"),
        thousands(promedio).alias("promedio_texto"),
    )
