"""Text normalization as native Spark column expressions.

Names in the call exports arrive in upper, title and lower case, with or
without accents, and with stray tabs, doubled and no-break spaces.  ``norm``
maps all of these spellings of one name to a single key, entirely inside the
JVM (``regexp_replace``, ``lower``, ``translate``) so it stays in whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw cell texts that mean "no value" in the exports (the spreadsheet and
# pandas conventions the files were produced with).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN", "None")

# Normalized province values that mean "no usable province".
PROVINCE_SENTINELS = ("0", "zona no delimitada")

# Letters that do not decompose into a base letter and a mark but are still
# spelled out when accents are removed.
LIGATURES = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"))

# Combining Diacritical Marks, dropped from decomposed text.
_COMBINING_RANGE = (0x0300, 0x036F)


@lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every character Python treats as white space (tab, no-break space, ...)."""
    return "".join(chr(cp) for cp in range(0x3001) if chr(cp).isspace())


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Return ``(accented, plain)`` strings for ``F.translate``.

    Built by rule from the Unicode decomposition of every letter of any script: a
    letter whose canonical decomposition is one base letter plus combining
    marks maps to that base letter.
    """
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x10000)):
        if ch.isalpha():
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def folding_table() -> tuple[str, str]:
    """One ``translate`` table for white space, accents and combining marks.

    White space maps to a plain space, accented Latin letters to their base
    letter, and combining marks (listed last, with no counterpart) are
    deleted.
    """
    ws = whitespace_chars().replace(" ", "")
    accented, plain = accent_table()
    marks = "".join(chr(cp) for cp in range(_COMBINING_RANGE[0], _COMBINING_RANGE[1] + 1))
    return ws + accented + marks, " " * len(ws) + plain


def null_tokens(col: Column | str) -> Column:
    """Turn the export's "no value" texts into SQL NULL; keep all else verbatim.

    An array keeps the generated code short: ``isin`` repeats itself for each text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.array_contains(F.array(*[F.lit(t) for t in NULL_TOKENS]), c), c)


def fold_letters(c: Column) -> Column:
    """Lower case without accents, every white space a plain space."""
    return F.lower(F.translate(c, *folding_table()))


def collapse_spaces(c: Column) -> Column:
    """Runs of spaces as one space, none at either end."""
    return F.trim(F.when(c.contains("  "), F.regexp_replace(c, " {2,}", " ")).otherwise(c))


def norm(col: Column | str) -> Column:
    """Normalize a place or service name for matching and grouping.

    White space runs become one space, the text is trimmed, lower-cased and
    its accents are removed.  One ``translate`` folds white space, accents
    and combining marks together; only texts with doubled spaces pay for a
    regular expression.  NULL stays NULL; a text of only spaces gives
    ``''``.  Applying it twice changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = fold_letters(c)
    for letter, spelled in LIGATURES:
        folded = F.replace(folded, F.lit(letter), F.lit(spelled))
    return collapse_spaces(folded)


def norm_province(col: Column | str) -> Column:
    """``norm`` with the "no province" sentinels (``0``, undelimited zone) as NULL."""
    n = norm(col)
    return F.when(~n.isin(*PROVINCE_SENTINELS), n)


def is_usable_province(normalized: Column) -> Column:
    """True when a normalized province value identifies a province.

    Never NULL, so it can be used directly in ``where`` and in counts.
    """
    return F.coalesce(~normalized.isin(*PROVINCE_SENTINELS), F.lit(False))
