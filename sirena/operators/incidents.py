"""From calls to incidents and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_KEYS = ("DPA_PARROQ", "Servicio", "Subtipo")


def group_calls(fact: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Calls of one parish, service and subtype that follow each other closely, as one incident.

    Each call comes at most ``gap_minutes`` after the one before; NULL services and
    subtypes are values of their own.  Calls without a time of day (NULL or exactly
    midnight) take no part.  ``(DPA_PARROQ, Servicio, Subtipo, inicio, fin, llamadas)``.

    Calls are counted per moment first, so that what one busy parish sends to a task
    is bounded by the moments of the calendar, not by its calls.
    """
    time = F.col("Fecha")
    timed = fact.where(time.isNotNull() & (time != F.date_trunc("day", time).cast("timestamp_ntz")))
    moments = timed.groupBy(*INCIDENT_KEYS, "Fecha").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*INCIDENT_KEYS).orderBy("Fecha")
    apart = time - F.lag(time).over(in_order) > F.make_dt_interval(mins=F.lit(gap_minutes))
    return (
        moments.withColumn("apart", apart)
        .withColumn("incident", F.sum(F.coalesce("apart", F.lit(False)).cast("int")).over(in_order))
        .groupBy(*INCIDENT_KEYS, "incident")
        .agg(F.min("Fecha").alias("inicio"), F.max("Fecha").alias("fin"), F.sum("n").alias("llamadas"))
        .drop("incident")
    )


def unusual_days(fact: DataFrame, provinces: DataFrame, weeks: int = 4) -> DataFrame:
    """Each province's calls per day against the same weekday in the weeks before and after.

    ``esperado`` is the mean over those of the dates 7, 14, ... days away that have any
    call, ``puntuacion`` the difference from it in units of its square root.  A province
    without calls on a day has 0 there.  ``(dia, DPA_PROVIN, Provincia, llamadas,
    comparados, esperado, puntuacion)``.

    After one count per day and province everything is as small as the calendar.
    """
    keyed = fact.where("Fecha is not null").select(F.to_date("Fecha").alias("dia"), F.substring("DPA_PARROQ", 1, 2).alias("DPA_PROVIN"))
    counted = keyed.groupBy("dia", "DPA_PROVIN").agg(F.count("*").alias("llamadas"))
    # Every day holds every province: one row per day with its counts by province, then opened up again.
    present = counted.agg(F.sort_array(F.collect_set("DPA_PROVIN")).alias("all"))
    days = counted.groupBy("dia").agg(F.map_from_entries(F.collect_list(F.struct("DPA_PROVIN", "llamadas"))).alias("counts"))
    full = days.select("dia", "counts", present.scalar().alias("all")).select("dia", "counts", F.explode("all").alias("DPA_PROVIN")).select(
        "dia", "DPA_PROVIN", F.coalesce(F.try_element_at("counts", F.col("DPA_PROVIN")), F.lit(0)).alias("llamadas")
    )
    offsets = F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w])
    nearby = full.select(F.explode(offsets).alias("offset"), "dia", "DPA_PROVIN", "llamadas").select(
        F.date_add("dia", F.col("offset")).alias("dia"), "DPA_PROVIN", F.col("llamadas").alias("other")
    )
    expected = nearby.groupBy("dia", "DPA_PROVIN").agg(F.count("*").cast("int").alias("comparados"), F.avg("other").alias("esperado"))
    names = provinces.select(F.col("prov_code").alias("DPA_PROVIN"), F.col("prov_name").alias("Provincia"))
    score = F.when(F.col("esperado") > 0, (F.col("llamadas") - F.col("esperado")) / F.sqrt("esperado"))
    return full.join(expected, ["dia", "DPA_PROVIN"], "left").join(names, "DPA_PROVIN", "left").select(
        "dia", "DPA_PROVIN", "Provincia", "llamadas", F.coalesce("comparados", F.lit(0)).alias("comparados"), "esperado", score.alias("puntuacion")
    )
