"""Parish-code cleanup as native column expressions.

Parish codes are six digits: two for the province, two for the canton and
two for the parish.  Exports lose the leading zero (``10150``), carry a
spreadsheet float suffix (``10150.0``), spaces, or extra digits.  Codes stay
text from ingest onward, because any numeric cast loses the leading zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 6
_ONLY_DIGITS = r"^[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_float_suffix(col: Column | str) -> Column:
    """Remove one literal trailing ``.0`` (a float export artefact)."""
    c = _c(col)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def clean_code(col: Column | str, width: int = CODE_WIDTH) -> Column:
    """Cleaned parish code: drop one ``.0``, trim, zero-pad 1..6 digits to six.

    Longer or non-digit codes are kept trimmed; NULL stays NULL.
    ``'10150.0'`` gives ``'010150'``, ``'1234567'`` and ``'ab'`` stay as
    they are.
    """
    t = F.trim(strip_float_suffix(col))
    return F.when(t.rlike(rf"^[0-9]{{1,{width}}}$"), F.lpad(t, width, "0")).otherwise(t)


def pad_key(col: Column | str, width: int = CODE_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` whatever the characters; never truncate.

    ``F.lpad`` alone would cut ``'1234567'`` to ``'123456'`` and create a
    false match, hence the length guard.
    """
    c = _c(col)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def catalog_code(col: Column | str, width: int = CODE_WIDTH) -> Column:
    """Catalogue code as a join key: trimmed and zero-padded to ``width``.

    Blank codes become NULL so that they never match.
    """
    t = F.trim(_c(col))
    return F.when(F.length(t) > 0, pad_key(t, width))


def join_key(col: Column | str, width: int = CODE_WIDTH) -> Column:
    """Six-character key of a cleaned call code (``clean_code`` then ``pad_key``)."""
    return pad_key(clean_code(col, width), width)


def strict_int(col: Column | str) -> Column:
    """Integer reading used by older stages: NULL for texts containing ``nan``
    and for anything that is not only digits (``'10150.0'`` gives NULL)."""
    c = _c(col)
    return F.when(~c.contains("nan") & c.rlike(_ONLY_DIGITS), c.try_cast("bigint"))


def lenient_int(col: Column | str) -> Column:
    """Decimal number truncated toward zero (``'10150.0'`` gives 10150).

    NULL when the trimmed text is not a decimal number or does not fit.
    """
    t = F.trim(_c(col))
    return F.when(
        t.rlike(_DECIMAL_NUMBER), t.try_cast("decimal(38,9)").try_cast("bigint")
    )
