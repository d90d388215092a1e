"""Codes and official names for calls whose place was typed wrongly.

All lookups go through the parish catalogue, which has a few thousand rows per edition:
it is broadcast after a size check, and the calls are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.functions.codes import catalog_code
from sirena.functions.text import norm
from sirena.operators.catalog import MAX_BROADCAST_CATALOG
from sirena.sources.exports import bounded_broadcast

PLACE = ("prov_norm", "canton_norm", "parr_norm")


def catalog_places(catalog: DataFrame) -> DataFrame:
    """``catalog_year``, ``code`` and the normalized names of every catalogue row with a code."""
    return catalog.select(
        F.col("edition_year").cast("int").alias("catalog_year"),
        catalog_code("dpa_parroq").alias("code"),
        *[norm(c).alias(n) for c, n in zip(("dpa_despro", "dpa_descan", "dpa_despar"), PLACE)],
    ).where("code is not null")


def recover_codes(geocoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """The geocoded table with missing codes found by name in the edition of the call's year.

    ``origen_codigo`` tells where ``DPA_PARROQ`` comes from: ``codigo`` (it was there),
    ``nombre`` (the three names belong to exactly one code), ``ambiguo`` (to several; it
    stays NULL) or ``ninguno``.  A missing name finds nothing.
    """
    by_name = catalog_places(catalog).dropna().groupBy("catalog_year", *PLACE).agg(
        F.min("code").alias("_least"), F.max("code").alias("_greatest")
    )
    found = geocoded.join(bounded_broadcast(by_name, MAX_BROADCAST_CATALOG), ["catalog_year", *PLACE], "left")
    has_code, one = F.col("DPA_PARROQ").isNotNull(), F.col("_least") == F.col("_greatest")
    origin = F.when(has_code, "codigo").when(one, "nombre").when(~one, "ambiguo").otherwise("ninguno")
    return found.select(
        *[c if c != "DPA_PARROQ" else F.coalesce(c, F.when(one, F.col("_least"))).alias(c) for c in geocoded.columns],
        origin.alias("origen_codigo"),
    )


def suggest_places(recovered: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every place without any code, the official parish of its province and year with the closest names.

    The distance is the number of edits that turn both names into the official ones; ties
    go to the smallest code.  Calls are counted per distinct place first, so the
    comparison grows with the places typed, not with the calls.
    """
    keys = ["catalog_year", *PLACE]
    places = recovered.where("origen_codigo = 'ninguno'").dropna(subset=list(PLACE)).groupBy(*keys).agg(F.count("*").alias("llamadas"))
    official = catalog_places(catalog).dropna().distinct().withColumnsRenamed({"canton_norm": "canton_oficial", "parr_norm": "parroquia_oficial"})
    distance = F.levenshtein("canton_norm", "canton_oficial") + F.levenshtein("parr_norm", "parroquia_oficial")
    candidate = F.struct(distance.alias("distancia"), "code", "canton_oficial", "parroquia_oficial")
    return (
        places.join(bounded_broadcast(official, MAX_BROADCAST_CATALOG), ["catalog_year", "prov_norm"], "left")
        .groupBy(*keys, "llamadas")
        .agg(F.min(F.when(F.col("code").isNotNull(), candidate)).alias("best"))
        .select(*keys, "llamadas", F.col("best.code").alias("DPA_PARROQ"), "best.canton_oficial", "best.parroquia_oficial", "best.distancia")
    )


def newest_names(catalog: DataFrame) -> DataFrame:
    """``DPA_PARROQ`` with the newest edition that lists it (``edicion``) and its names there.

    Of a code listed more than once each name is the smallest, on its own.
    """
    listed = catalog.select(
        catalog_code("dpa_parroq").alias("DPA_PARROQ"), F.col("edition_year").cast("int").alias("edicion"),
        F.trim("dpa_despro").alias("provincia"), F.trim("dpa_descan").alias("Canton"), F.trim("dpa_despar").alias("Parroquia"),
    ).where("DPA_PARROQ is not null")
    names = ("provincia", "Canton", "Parroquia")
    editions = listed.groupBy("DPA_PARROQ", "edicion").agg(*[F.min(c).alias(c) for c in names])
    return editions.groupBy("DPA_PARROQ").agg(F.max(F.struct("edicion", *names)).alias("newest")).select("DPA_PARROQ", "newest.*")


def with_official_names(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact under official names: all calls of a code carry the same three, whatever was typed and when.

    ``parroquia_escrita`` keeps the parish as typed, ``difiere`` tells whether it is another
    name than the official one.
    """
    typed = fact.select("Fecha", "DPA_PARROQ", "Servicio", "Subtipo", F.col("Parroquia").alias("parroquia_escrita"))
    named = typed.join(bounded_broadcast(newest_names(catalog), MAX_BROADCAST_CATALOG), "DPA_PARROQ", "left")
    return named.select(
        "Fecha", "DPA_PARROQ", "provincia", "Canton", "Parroquia", "Servicio", "Subtipo", "edicion", "parroquia_escrita",
        (F.col("parroquia_escrita") != norm("Parroquia")).alias("difiere"),
    )
