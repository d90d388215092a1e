"""Call-date parsing and calendar labels as native column expressions.

Exports write the call time day first (``5/7/2021``, ``05/07/2021 08:05:09``)
or, in files re-exported by the cleaning stage, ISO (``2021-07-05 08:05:00``).
Parsing recognises each layout with one regular expression, brings day-first
texts into ISO order and casts them; the result is a time-zone-free timestamp, and impossible dates such as
``31/2/2021`` become NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"

# Spanish month abbreviations for months 1 to 12, as shown on the reports.
MONTH_ABBREVIATIONS = (
    "Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic",
)
# Spanish weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _day_first_as_iso(text: Column) -> Column:
    """``d/M/yyyy`` with an optional time as ``yyyy-M-d`` with the same time."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year_and_time = F.substring_index(text, "/", -1)
    return F.concat(
        F.substring(year_and_time, 1, 4), F.lit("-"), month, F.lit("-"), day, F.substring(year_and_time, 5, len(" HH:mm:ss"))
    )


def parse_call_date(col: Column | str) -> Column:
    """Parse a raw call date, day first, to ``timestamp_ntz``.

    Accepted: ``d/M/yyyy`` with optional `` H:mm`` or `` H:mm:ss``, and
    ``yyyy-MM-dd`` with optional `` HH:mm`` or `` HH:mm:ss``; a date alone
    means midnight.  Anything else, and impossible dates, give NULL.
    """
    t = F.trim(_c(col))
    iso = F.when(t.rlike(DAY_FIRST), _day_first_as_iso(t)).when(t.rlike(ISO_DATE), t)
    return iso.try_cast("timestamp_ntz")


def parse_iso_timestamp(col: Column | str) -> Column:
    """Read back a timestamp written as ISO text; NULL when unreadable."""
    return _c(col).try_cast("timestamp_ntz")


def weekday_monday0(ts: Column | str) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_c(ts))


def year_month_label(ts: Column | str) -> Column:
    """Month bucket as ``yyyy-MM``; NULL for a NULL time."""
    return F.date_format(_c(ts), "yyyy-MM")


def timestamp_text(ts: Column | str) -> Column:
    """Time as ``yyyy-MM-dd HH:mm:ss`` text, the layout written to CSV files."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Year, month, hour, weekday (Monday 0) and month label of a call time."""
    t = _c(ts)
    return {
        "Ano": F.year(t),
        "Mes": F.month(t),
        "Hora": F.hour(t),
        "DiaSemana": weekday_monday0(t),
        "Ano_Mes": year_month_label(t),
    }


def _name_at(names: tuple[str, ...], position: Column) -> Column:
    # element_at rejects 0 and counts negative positions from the end, so
    # only 1..len(names) is looked up.
    array = F.array(*[F.lit(n) for n in names])
    return F.when((position >= 1) & (position <= len(names)), F.element_at(array, position))


def month_abbreviation(month: Column | str) -> Column:
    """Spanish abbreviation of a month number 1..12 (NULL outside)."""
    return _name_at(MONTH_ABBREVIATIONS, _c(month).cast("int"))


def weekday_name(weekday: Column | str) -> Column:
    """Spanish name of a weekday number, Monday 0 (NULL outside 0..6)."""
    return _name_at(WEEKDAY_NAMES, _c(weekday).cast("int") + 1)
