"""Cleaning of raw call rows.

One narrow projection: every text column is normalized once, the parish
code is cleaned, and rows without a usable province are dropped.  There is
no shuffle; the step fuses with the scan into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirena.functions.codes import clean_code
from sirena.functions.text import PROVINCE_SENTINELS, fold_letters, is_usable_province, norm

NAME_COLUMNS = ("provincia", "Canton", "Parroquia")
TEXT_COLUMNS = ("provincia", "Canton", "Parroquia", "Servicio", "Subtipo")
NORM_COLUMNS = (("prov_norm", "provincia"), ("canton_norm", "Canton"), ("parr_norm", "Parroquia"))


def usable_province(raw_province: Column) -> Column:
    """True when the normalized province is not NULL, ``0`` or the undelimited zone.

    Only names that begin like one of these, or with a letter beyond ASCII, are folded.
    The lambda keeps this test apart from the code generated for the columns, which
    together with it would be too long to be compiled, and then is many times slower.
    """
    initials = "".join(s[0] + s[0].upper() for s in PROVINCE_SENTINELS)
    doubtful = raw_province.rlike(rf"^[\x00-\x20]*([{initials}]|[^\x00-\x7f])")
    spellings = "|".join(s.replace(" ", " +") for s in PROVINCE_SENTINELS)
    unusable = F.exists(F.array(fold_letters(raw_province)), lambda name: name.rlike(f"^ *({spellings}) *$"))
    return F.when(raw_province.isNull(), False).when(doubtful, ~unusable).otherwise(True)


def normalize_calls(raw: DataFrame) -> DataFrame:
    """Normalize names, service and subtype; clean the parish code.

    ``prov_norm``, ``canton_norm`` and ``parr_norm`` repeat the normalized
    names (they are the matching keys of the catalogue).  Other columns are
    carried unchanged.  Each expression is computed once and referenced by
    name afterwards, so the plan does not inline it repeatedly.
    """
    present = set(raw.columns)
    replaced = {c: norm(F.col(c)) for c in TEXT_COLUMNS if c in present}
    if "Cod_Parroquia" in present:
        replaced["Cod_Parroquia"] = clean_code(F.col("Cod_Parroquia"))
    out = raw.withColumns(replaced)
    return out.withColumns({alias: F.col(src) for alias, src in NORM_COLUMNS})


def drop_unusable_province(calls: DataFrame, column: str = "provincia") -> DataFrame:
    """Keep rows whose (already normalized) province is usable."""
    return calls.where(is_usable_province(F.col(column)))


def clean_calls(raw: DataFrame) -> DataFrame:
    """Normalize raw calls and drop those without a usable province.

    Repeated rows are kept: equal rows may be separate calls.
    """
    return normalize_calls(raw.where(usable_province(F.col("provincia"))))


def province_filter_counts(raw: DataFrame) -> DataFrame:
    """Rows before and after the province filter, in one pass over ``raw``.

    ``(antes, despues, eliminadas)``.
    """
    keep = usable_province(F.col("provincia"))
    return raw.agg(
        F.count(F.lit(1)).alias("antes"),
        F.count_if(keep).alias("despues"),
    ).withColumn("eliminadas", F.col("antes") - F.col("despues"))


CLEAN_OUTPUT = (
    ("source_file", "source_file"),
    ("Fecha", "fecha"),
    ("provincia", "provincia"),
    ("Canton", "canton"),
    ("Cod_Parroquia", "cod_parroquia"),
    ("Parroquia", "parroquia"),
    ("Servicio", "servicio"),
    ("Subtipo", "subtipo"),
    ("prov_norm", "prov_norm"),
    ("canton_norm", "canton_norm"),
    ("parr_norm", "parr_norm"),
)


def as_clean_table(cleaned: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The cleaned rows under the lower-case column names of the clean table."""
    return cleaned.select(*[F.col(s).alias(d) for s, d in CLEAN_OUTPUT], *extra)
