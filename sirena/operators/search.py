"""Searches for one place in the raw calls and in the catalogue.

These back the investigation of a bad export: exact lookups ignore case but
respect accents and spacing, term searches look for substrings, and catalogue
searches compare normalized names.  All are filters, so Spark pushes them to
the scan and evaluates them in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirena.functions.text import norm


def _eq_ci(column: str, value: str) -> Column:
    return F.coalesce(F.upper(F.col(column)) == F.upper(F.lit(value)), F.lit(False))


def find_place_exact(raw: DataFrame, province: str, canton: str, parish: str) -> DataFrame:
    """Rows whose province, canton and parish equal the given texts, ignoring case."""
    return raw.where(
        _eq_ci("provincia", province) & _eq_ci("Canton", canton) & _eq_ci("Parroquia", parish)
    )


def contains_all(column: str, terms: Sequence[str]) -> Column:
    """True when the lower-cased column contains every lower-cased term."""
    c = F.lower(F.col(column))
    cond = F.lit(True)
    for t in terms:
        cond = cond & c.contains(F.lower(F.lit(t)))
    return F.coalesce(cond & F.col(column).isNotNull(), F.lit(False))


def find_place_terms(raw: DataFrame, terms: Sequence[str], column: str = "Parroquia") -> DataFrame:
    """Rows whose ``column`` contains every term, ignoring case."""
    if not terms:
        raise ValueError("at least one search term is required")
    return raw.where(contains_all(column, terms))


def split_terms(text: str) -> list[str]:
    """Lower-cased search terms of a place name, split on spaces."""
    return [t for t in text.lower().split(" ") if t]


def lookup_with_fallback(raw: DataFrame, province: str, canton: str, parish: str) -> DataFrame:
    """Exact matches (``nivel`` 1), or only if there are none the parish-term matches (2).

    The choice is made inside the plan with an ``EXISTS`` subquery, so the
    tiers never mix and nothing is collected to decide.
    """
    exact = find_place_exact(raw, province, canton, parish)
    tier1 = exact.select(F.lit(1).alias("nivel"), *raw.columns)
    terms = split_terms(parish)
    if terms:
        loose = raw.where(contains_all("Parroquia", terms))
    else:
        loose = raw.where(F.lit(False))
    tier2 = loose.where(~exact.exists()).select(F.lit(2).alias("nivel"), *raw.columns)
    return tier1.unionByName(tier2)


CATALOG_NAME_COLUMNS = ("dpa_despro", "dpa_descan", "dpa_despar")


def search_catalog(catalog: DataFrame, text: str, mode: str = "regex", column: str = "dpa_despar") -> DataFrame:
    """Catalogue rows whose normalized name matches a regex or equals a name."""
    if column not in CATALOG_NAME_COLUMNS:
        raise ValueError(f"column must be one of {CATALOG_NAME_COLUMNS}")
    name = norm(F.col(column))
    if mode == "regex":
        cond = name.rlike(text)
    elif mode == "equals":
        cond = name == norm(F.lit(text))
    else:
        raise ValueError("mode must be 'regex' or 'equals'")
    return catalog.where(F.coalesce(cond, F.lit(False)))
