"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from sirena.functions import codes, dates, formatting, text


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_norm_spacing_accents_case(spark):
    values = ["\t San  Cristóbal ", "San  CRISTÓBAL", "  ", None, "ÑAJATE", "Straße Æsir Œuvre", "é"]
    got = _one(spark, values, text.norm)
    assert got == ["san cristobal", "san cristobal", "", None, "najate", "strasse aesir oeuvre", "e"]


def test_norm_is_idempotent(spark):
    values = ["  Zona  No Delimitada", "LA  TRONCAL\t", "Cañar", "Ünïcödé text"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.norm(F.col("v")).alias("n"))
    twice = once.select(text.norm(F.col("n")).alias("n2"), "n")
    assert all(r["n"] == r["n2"] for r in twice.collect())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aeiouAEIOUáéíóúÁÉÍÓÚñÑ \t ", max_size=12), min_size=1, max_size=8))
def test_norm_ignores_case_accents_and_spacing(spark, words):
    import unicodedata

    def plain(s: str) -> str:
        s = " ".join(s.split()).lower()
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))

    got = _one(spark, words, text.norm)
    assert got == [plain(w) for w in words]


def test_province_sentinels(spark):
    got = _one(spark, ["0", " Zona No  Delimitada", "ZONA NO DELIMITADA", "Azuay", None, " "], text.norm_province)
    assert got == [None, None, None, "azuay", None, ""]


def test_null_tokens(spark):
    got = _one(spark, ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None", " NA", "na", "x"], text.null_tokens)
    assert got == [None] * 8 + [" NA", "na", "x"]


def test_clean_code_and_key(spark):
    values = ["10150.0", "1234567", "ab", None, " 10150 ", "0", "010150", "10150.0.0"]
    assert _one(spark, values, codes.clean_code) == [
        "010150", "1234567", "ab", None, "010150", "000000", "010150", "10150.0",
    ]
    assert _one(spark, values, codes.join_key) == [
        "010150", "1234567", "0000ab", None, "010150", "000000", "010150", "10150.0",
    ]


def test_legacy_integer_readings(spark):
    values = ["010150", "10150.0", "000nan", "-5", "1e3", " 7 "]
    assert _one(spark, values, codes.strict_int) == [10150, None, None, None, None, None]
    assert _one(spark, values, codes.lenient_int) == [10150, 10150, None, -5, None, 7]


def test_parse_call_date(spark):
    values = [
        "1/7/2021", "1/7/2021 8:05", "05/07/2021 08:05:09", "31/2/2021", "29/2/2024", "29/2/2023",
        "2021-07-05 10:11:12", "2021-07-05", "sin fecha", "00/00/0000", "5/7/21", "5/7/2021 24:00",
        "5/7/2021 10:60", "5/7/2021 10:10:60", " 5/7/2021 ", "2021-7-5",
    ]
    assert _one(spark, values, dates.parse_call_date) == [
        dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 1, 8, 5), dt.datetime(2021, 7, 5, 8, 5, 9), None,
        dt.datetime(2024, 2, 29), None, dt.datetime(2021, 7, 5, 10, 11, 12), dt.datetime(2021, 7, 5), None,
        None, None, None, None, None, dt.datetime(2021, 7, 5), None,
    ]


def test_calendar_and_names(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 7, 5, 13, 0),), (None,)], "t timestamp_ntz")
    cols = dates.calendar_columns(F.col("t"))
    rows = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    assert tuple(rows[0]) == (2021, 7, 13, 0, "2021-07")
    assert tuple(rows[1]) == (None,) * 5
    names = spark.range(-1, 8).select(dates.weekday_name(F.col("id"))).collect()
    assert [r[0] for r in names] == [None, "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo", None]
    months = spark.range(0, 14).select(dates.month_abbreviation(F.col("id"))).collect()
    assert [r[0] for r in months][1:13] == list(dates.MONTH_ABBREVIATIONS)
    assert months[0][0] is None and months[13][0] is None


def test_percent_half_even_and_zero_total(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 8), (7, 9), (5, 5)], "k long, n long")
    got = [r[0] for r in df.select(formatting.percent("k", "n")).collect()]
    assert got == [3.12, 0.0, 12.5, 77.78, 100.0]


def test_labels(spark):
    df = spark.createDataFrame([("san jose", "azul"), (None, "azul"), ("x", None)], "a string, b string")
    got = [r[0] for r in df.select(formatting.place_label("a", "b")).collect()]
    assert got == ["san jose (azul)", None, None]
    n = spark.createDataFrame([(1234567.0,), (124.5,), (125.5,)], "x double")
    assert [r[0] for r in n.select(formatting.thousands("x")).collect()] == ["1,234,567", "124", "126"]
