"""Percentages, labels and display text for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places, ties to even (``rint`` based)."""
    scale = 10.0**decimals
    return F.rint(x * scale) / scale


def percent(part: Column | str, total: Column | str, decimals: int = 2) -> Column:
    """``part / total * 100`` rounded half to even; 0.0 when ``total`` is 0."""
    ratio = F.try_divide(_c(part).cast("double"), _c(total).cast("double")) * 100.0
    return F.coalesce(round_half_even(ratio, decimals), F.lit(0.0))


def thousands(x: Column | str) -> Column:
    """Whole number with a comma every three digits (``1234567`` -> ``1,234,567``).

    The value is rounded half to even first.
    """
    return F.format_number(F.rint(_c(x).cast("double")), 0)


def place_label(name: Column | str, province: Column | str) -> Column:
    """``name (province)``; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``, which skips NULLs) keeps that rule.
    """
    return F.concat(_c(name), F.lit(" ("), _c(province), F.lit(")"))


def period_label(first: Column | str, last: Column | str) -> Column:
    """``first - last`` year range, e.g. ``2021 - 2025``."""
    return F.concat(_c(first).cast("string"), F.lit(" - "), _c(last).cast("string"))
