"""The yearly parish catalogue: preparation, matching and set differences.

The catalogue has a few thousand rows per edition whatever the volume of
calls, so matching is one broadcast hash join on ``(edition year, code)``:
the call side is never shuffled, and a parish receiving a tenth of all calls
costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.functions.codes import catalog_code, clean_code, lenient_int, pad_key
from sirena.functions.text import norm
from sirena.sources.exports import bounded_broadcast

CATALOG_COLUMNS = ("DPA_PROVIN", "DPA_DESPRO", "DPA_CANTON", "DPA_DESCAN", "DPA_PARROQ", "DPA_DESPAR")

# Upper bound on catalogue rows for broadcasting (parishes x editions with a
# wide margin); a larger catalogue is joined by shuffle instead.
MAX_BROADCAST_CATALOG = 2_000_000


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` (case-insensitive), failing with the names that are missing."""
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in lower]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df.select(*[F.col(lower[c.lower()]).alias(c) for c in columns])


def catalog_editions(catalog: DataFrame) -> DataFrame:
    """All editions as ``catalog_year`` plus the six required columns, as stored.

    Rows null in all six columns (blank sheet rows) are dropped; repeated
    rows stay.  Fails naming any required column that is missing.
    """
    required = require_columns(catalog, ("edition_year",) + CATALOG_COLUMNS)
    any_value = F.coalesce(*[F.col(c) for c in CATALOG_COLUMNS]).isNotNull()
    return required.where(any_value).select(
        F.col("edition_year").cast("int").alias("catalog_year"), *CATALOG_COLUMNS
    )


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Lookup of distinct parish codes per edition with normalized names.

    Codes are trimmed and zero-padded to six; province and canton codes to
    two and four.  A code listed twice in one edition keeps the row whose
    parish name is smallest in code-point order.  Rows without a code are
    left out.
    """
    src = require_columns(catalog, ("edition_year",) + CATALOG_COLUMNS)
    keyed = src.select(
        F.col("edition_year").cast("int").alias("edition_year"),
        catalog_code(F.col("DPA_PARROQ")).alias("code"),
        F.struct(
            F.col("DPA_DESPAR").isNull().alias("_no_name"),
            F.col("DPA_DESPAR").alias("_name"),
            pad_key(F.trim("DPA_PROVIN"), 2).alias("DPA_PROVIN"),
            F.trim("DPA_DESPRO").alias("DPA_DESPRO"),
            pad_key(F.trim("DPA_CANTON"), 4).alias("DPA_CANTON"),
            F.trim("DPA_DESCAN").alias("DPA_DESCAN"),
            F.trim("DPA_DESPAR").alias("DPA_DESPAR"),
        ).alias("r"),
    ).where(F.col("code").isNotNull())
    best = keyed.groupBy("edition_year", "code").agg(F.min("r").alias("r"))
    return best.select(
        "edition_year",
        "r.DPA_PROVIN",
        "r.DPA_DESPRO",
        "r.DPA_CANTON",
        "r.DPA_DESCAN",
        F.col("code").alias("DPA_PARROQ"),
        "r.DPA_DESPAR",
        norm(F.col("r.DPA_DESPRO")).alias("prov_norm"),
        norm(F.col("r.DPA_DESCAN")).alias("canton_norm"),
        norm(F.col("r.DPA_DESPAR")).alias("parr_norm"),
    )


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct ``(edition_year, code)`` pairs of the catalogue.

    Distinct keys guarantee that a code listed twice never multiplies a call.
    """
    return (
        catalog.select(
            F.col("edition_year").cast("int").alias("edition_year"),
            catalog_code(F.col("dpa_parroq")).alias("code"),
        )
        .where(F.col("code").isNotNull())
        .distinct()
    )


def match_catalog(
    calls: DataFrame,
    catalog: DataFrame,
    year_column: str = "catalog_year",
    code_column: str = "Cod_Parroquia",
    max_broadcast: int = MAX_BROADCAST_CATALOG,
) -> DataFrame:
    """Left-join cleaned calls to the catalogue edition of their year.

    Adds ``DPA_PARROQ``: the call's cleaned code when that edition lists it,
    else NULL.  The call side keeps its partitioning; the catalogue side is
    broadcast after a size check.
    """
    keys = bounded_broadcast(catalog_keys(catalog), max_broadcast)
    cond = (calls[year_column] == keys["edition_year"]) & (calls[code_column] == keys["code"])
    joined = calls.join(keys, cond, "left")
    return joined.select(*[calls[c] for c in calls.columns], keys["code"].alias("DPA_PARROQ"))


def match_edition(calls: DataFrame, catalog: DataFrame, edition: int, code_column: str = "Cod_Parroquia") -> DataFrame:
    """Left-join cleaned calls to one given catalogue edition (any folder)."""
    keys = catalog_keys(catalog.where(F.col("edition_year") == edition)).select("code")
    keys = bounded_broadcast(keys, MAX_BROADCAST_CATALOG)
    joined = calls.join(keys, calls[code_column] == keys["code"], "left")
    return joined.select(*[calls[c] for c in calls.columns], keys["code"].alias("DPA_PARROQ"))


def earliest_edition(catalog: DataFrame) -> int | None:
    """The earliest edition year (a one-row result)."""
    return catalog.agg(F.min("edition_year")).first()[0]


def orphan_codes(cleaned_codes: DataFrame, catalog: DataFrame, edition: int) -> DataFrame:
    """Numeric call codes absent from one edition, with occurrences: ``(codigo, veces)``.

    Codes are compared as whole numbers (so leading zeros and a ``.0``
    suffix do not matter); non-numeric and NULL codes are ignored.  Calls
    are pre-aggregated per code before the anti-join, so the shuffle carries
    one row per distinct code and map task.
    """
    calls = (
        cleaned_codes.select(lenient_int(F.col("code")).alias("codigo"))
        .where(F.col("codigo").isNotNull())
        .groupBy("codigo")
        .agg(F.count(F.lit(1)).alias("veces"))
    )
    listed = (
        catalog.where(F.col("edition_year") == edition)
        .select(lenient_int(F.col("dpa_parroq")).alias("codigo"))
        .where(F.col("codigo").isNotNull())
        .distinct()
    )
    listed = bounded_broadcast(listed, MAX_BROADCAST_CATALOG)
    return calls.join(listed, "codigo", "left_anti")


def codes_not_in_catalog(cleaned_codes: DataFrame, catalog: DataFrame, edition: int) -> DataFrame:
    """Distinct call codes an edition does not list, compared as padded text.

    ``(codigo)``; an EXCEPT DISTINCT of the two code sets.
    """
    calls = cleaned_codes.select(pad_key(F.trim(F.col("code"))).alias("codigo")).where(
        F.col("codigo").isNotNull()
    )
    listed = catalog.where(F.col("edition_year") == edition).select(
        pad_key(F.trim(F.col("dpa_parroq"))).alias("codigo")
    )
    return calls.subtract(listed)


def columns_without_nulls(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per edition, the listed columns with no NULL value: ``(edition_year, columna, posicion)``.

    One aggregate pass counts NULLs of every column per edition; the result
    is unpivoted and filtered.
    """
    counts = catalog.groupBy("edition_year").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    stacked = counts.select(
        "edition_year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("columna"), F.lit(i + 1).alias("posicion"), F.col(c).alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s"),
    )
    return stacked.where(F.col("s.nulls") == 0).select(
        F.col("edition_year").cast("int").alias("edition_year"), "s.columna", "s.posicion"
    )


def clean_call_codes(cleaned: DataFrame, column: str = "Cod_Parroquia") -> DataFrame:
    """Project a cleaned frame to its code column as ``code``."""
    return cleaned.select(F.col(column).alias("code"))


def raw_code_mapping(raw: DataFrame, column: str = "Cod_Parroquia") -> DataFrame:
    """Every distinct raw code with its cleaned text and join key.

    ``(valor, limpio, clave)``.
    """
    values = raw.select(F.col(column).alias("valor")).where(F.col("valor").isNotNull()).distinct()
    limpio = clean_code(F.col("valor"))
    return values.select("valor", limpio.alias("limpio"), pad_key(limpio).alias("clave"))
