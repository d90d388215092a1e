"""Count tables ("marts") of the reporting layer, computed from the fact.

Every mart is an exact group-by count.  Spark plans each as a partial
aggregate in the map tasks followed by a small shuffle of partial counts, so
the two provinces that hold half of all calls never concentrate raw rows in
one task.  ``all_marts`` computes the seven marts plus the metadata counts in
a single scan of the fact with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirena.functions.dates import calendar_columns, weekday_monday0, year_month_label
from sirena.operators.ordering import running_totals

FACT_COLUMNS = (
    "Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo", "DPA_PARROQ",
)
CALENDAR_NAMES = ("Año", "Mes", "Hora", "DiaSemana", "Año_Mes")


def _count() -> Column:
    return F.count(F.lit(1)).alias("Cantidad")


def with_calendar(fact: DataFrame) -> DataFrame:
    """The fact with ``Ano, Mes, Hora, DiaSemana, Ano_Mes`` of ``Fecha`` (NULL when it is NULL)."""
    return fact.withColumns(calendar_columns(F.col("Fecha")))


def count_by_year_month(fact: DataFrame) -> DataFrame:
    """``(Ano, Mes, Cantidad)`` over dated fact rows; no gap filling."""
    f = F.col("Fecha")
    return (
        fact.where(f.isNotNull())
        .groupBy(F.year(f).alias("Ano"), F.month(f).alias("Mes"))
        .agg(_count())
    )


def count_by_weekday(fact: DataFrame) -> DataFrame:
    """``(DiaSemana, Cantidad)``, Monday 0, over dated fact rows."""
    f = F.col("Fecha")
    return fact.where(f.isNotNull()).groupBy(weekday_monday0(f).alias("DiaSemana")).agg(_count())


def count_by_province(fact: DataFrame) -> DataFrame:
    """``(Provincia, Cantidad)``, largest first, ties by name."""
    return (
        fact.where(F.col("provincia").isNotNull())
        .groupBy(F.col("provincia").alias("Provincia"))
        .agg(_count())
        .orderBy(F.desc("Cantidad"), F.asc("Provincia"))
    )


def count_by_month_province(fact: DataFrame) -> DataFrame:
    """Sparse monthly series ``(Ano_Mes, provincia, Cantidad)`` over dated rows."""
    f = F.col("Fecha")
    return (
        fact.where(f.isNotNull() & F.col("provincia").isNotNull())
        .groupBy(year_month_label(f).alias("Ano_Mes"), F.col("provincia"))
        .agg(_count())
    )


def count_by_canton(fact: DataFrame) -> DataFrame:
    """``(Canton, provincia, Cantidad)``; a canton name in two provinces is two rows."""
    return (
        fact.where(F.col("Canton").isNotNull() & F.col("provincia").isNotNull())
        .groupBy("Canton", "provincia")
        .agg(_count())
    )


def count_by_year_service(fact: DataFrame) -> DataFrame:
    """``(Ano, Servicio, Cantidad)`` over rows with a date and a service."""
    f = F.col("Fecha")
    return (
        fact.where(f.isNotNull() & F.col("Servicio").isNotNull())
        .groupBy(F.year(f).alias("Ano"), F.col("Servicio"))
        .agg(_count())
    )


def parish_counts(fact: DataFrame) -> DataFrame:
    """``(Parroquia, provincia, Cantidad)``; same-named parishes of a province merge."""
    return (
        fact.where(F.col("Parroquia").isNotNull() & F.col("provincia").isNotNull())
        .groupBy("Parroquia", "provincia")
        .agg(_count())
    )


def parish_order() -> list[Column]:
    """Busiest first, then parish and province ascending."""
    return [F.desc("Cantidad"), F.asc("Parroquia"), F.asc("provincia")]


def rank_parishes(fact: DataFrame) -> DataFrame:
    """Parish ranking ``(posicion, Parroquia, provincia, Cantidad)``.

    Positions follow ``Cantidad`` descending, then parish and province
    ascending; they are assigned with distributed running totals, not a
    single-task window.
    """
    counts = parish_counts(fact)
    ranked = running_totals(counts, parish_order(), out="_pos")
    return ranked.select(
        F.col("_pos").cast("int").alias("posicion"), "Parroquia", "provincia", "Cantidad"
    )


def dataset_metadata(fact: DataFrame) -> DataFrame:
    """One summary row of the fact.

    ``total_registros, anos, primer_ano, ultimo_ano, provincias, servicios,
    columnas``; the year list is built from distinct years only, so it is
    bounded by the calendar, not by the data.
    """
    year = F.year("Fecha")
    summary = fact.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.sort_array(F.collect_set(year)).alias("anos"),
        F.count_distinct("provincia").alias("provincias"),
        F.count_distinct("Servicio").alias("servicios"),
    )
    return summary.select(
        "total_registros",
        F.col("anos").cast("array<int>").alias("anos"),
        F.array_min("anos").cast("int").alias("primer_ano"),
        F.array_max("anos").cast("int").alias("ultimo_ano"),
        "provincias",
        "servicios",
        F.array(*[F.lit(c) for c in FACT_COLUMNS + CALENDAR_NAMES]).alias("columnas"),
    )


# Each mart: name, first key, optional second key.  Keys are computed once as
# grouping columns of a single grouping-sets aggregate.
MART_KEYS = (
    ("ano_mes", "y", "m"),
    ("dia_semana", "wd", None),
    ("provincia", "prov", None),
    ("evolucion_provincia", "ym", "prov"),
    ("canton", "canton", "prov"),
    ("ano_servicio", "y", "serv"),
    ("ranking_parroquias", "parr", "prov"),
)
# Extra grouping sets feeding the metadata record: services and the total.
_META_SETS = (("servicios", ("serv",)), ("total", ()))


def all_marts(fact: DataFrame, *by: str) -> DataFrame:
    """The seven marts as one long table ``(mart, key1, key2, Cantidad)``.

    One scan of the fact; ``grouping_id`` tells a subtotal's NULL from a
    NULL key, and groups with a NULL key are left out.  Keys are text,
    numbers in plain decimal.  The fact is counted by all keys together before
    the counts are expanded into the sets.  Two extra sets (``servicios`` per service and
    ``total``) carry what the metadata record needs.  With columns ``by``, which come
    first in the result, every group of theirs has marts of its own.
    """
    f = F.col("Fecha")
    keyed = fact.select(
        *by,
        F.year(f).cast("string").alias("y"),
        F.month(f).cast("string").alias("m"),
        weekday_monday0(f).cast("string").alias("wd"),
        F.col("provincia").alias("prov"),
        year_month_label(f).alias("ym"),
        F.col("Canton").alias("canton"),
        F.col("Servicio").alias("serv"),
        F.col("Parroquia").alias("parr"),
    )
    names = ["y", "m", "wd", "prov", "ym", "canton", "serv", "parr"]
    sets = [[k for k in (k1, k2) if k] for _, k1, k2 in MART_KEYS] + [list(s) for _, s in _META_SETS]
    counted = keyed.groupBy(*by, *names).agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupingSets([[F.col(c) for c in (*by, *s)] for s in sets], *[F.col(c) for c in (*by, *names)])
    agg = grouped.agg(F.sum("n").alias("Cantidad"), F.grouping_id().alias("_gid"))

    def gid(keys: list[str]) -> int:
        # grouping_id bit i (from the left, most significant first) is 1 when
        # column i is aggregated away; those of ``by``, the most significant, never are.
        bits = 0
        for i, c in enumerate(names):
            if c not in keys:
                bits |= 1 << (len(names) - 1 - i)
        return bits

    mart = None
    key1 = None
    key2 = None
    valid = None
    entries = [(m, [k for k in (k1, k2) if k]) for m, k1, k2 in MART_KEYS] + [
        (m, list(s)) for m, s in _META_SETS
    ]
    for name, keys in entries:
        is_set = F.col("_gid") == gid(keys)
        first = F.col(keys[0]) if keys else F.lit(None).cast("string")
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        mart = F.when(is_set, F.lit(name)) if mart is None else mart.when(is_set, F.lit(name))
        key1 = F.when(is_set, first) if key1 is None else key1.when(is_set, first)
        key2 = F.when(is_set, second) if key2 is None else key2.when(is_set, second)
        valid = F.when(is_set, not_null) if valid is None else valid.when(is_set, not_null)
    return agg.where(valid).select(
        *by, mart.alias("mart"), key1.alias("key1"), key2.alias("key2"), "Cantidad"
    )


def marts_only(long_marts: DataFrame) -> DataFrame:
    """The seven marts of ``all_marts`` without the metadata helper sets."""
    return long_marts.where(F.col("mart").isin(*[m for m, _, _ in MART_KEYS]))


def metadata_from_marts(long_marts: DataFrame) -> DataFrame:
    """The metadata record derived from ``all_marts`` output (one small pass)."""
    m = F.col("mart")
    summary = long_marts.agg(
        F.sum(F.when(m == "total", F.col("Cantidad"))).alias("total_registros"),
        F.sort_array(F.collect_set(F.when(m == "ano_mes", F.col("key1").cast("int")))).alias("anos"),
        F.count_distinct(F.when(m == "provincia", F.col("key1"))).alias("provincias"),
        F.count_distinct(F.when(m == "servicios", F.col("key1"))).alias("servicios"),
    )
    return summary.select(
        F.coalesce(F.col("total_registros"), F.lit(0)).cast("bigint").alias("total_registros"),
        F.col("anos").cast("array<int>").alias("anos"),
        F.col("provincias").cast("bigint").alias("provincias"),
        F.col("servicios").cast("bigint").alias("servicios"),
        F.array(*[F.lit(c) for c in FACT_COLUMNS + CALENDAR_NAMES]).alias("columnas"),
    )


MART_FILES = {
    "ano_mes": ("conteos_ano_mes", ("Año", "int"), ("Mes", "int")),
    "dia_semana": ("conteos_dia_semana", ("DiaSemana", "int"), None),
    "provincia": ("conteos_provincia", ("Provincia", "string"), None),
    "evolucion_provincia": ("evolucion_provincia", ("Año_Mes", "string"), ("provincia", "string")),
    "canton": ("conteos_canton", ("Canton", "string"), ("provincia", "string")),
    "ano_servicio": ("conteos_ano_servicio", ("Año", "int"), ("Servicio", "string")),
    "ranking_parroquias": ("ranking_parroquias", ("Parroquia", "string"), ("provincia", "string")),
}


def mart_table(long_marts: DataFrame, mart: str) -> DataFrame:
    """One mart of ``all_marts`` with its own column names and types."""
    _, (c1, t1), second = MART_FILES[mart]
    cols = [F.col("key1").cast(t1).alias(c1)]
    if second:
        c2, t2 = second
        cols.append(F.col("key2").cast(t2).alias(c2))
    out = long_marts.where(F.col("mart") == mart).select(*cols, "Cantidad")
    if mart in ("provincia", "ranking_parroquias"):
        out = out.orderBy(F.desc("Cantidad"), *[F.asc(c) for c in [c1] + ([second[0]] if second else [])])
    return out
