"""Codes found by name, suggestions, official names and repeated files; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from sirena.functions.text import norm
from sirena.operators import places
from sirena.plans import geocode as geo

CATALOG = [
    (2021, " 10150", "Azuay", "Cuenca", "Cuenca "), (2021, "010151", "AZUAY", "CUENCA", "Baños"),
    (2021, "010151", "AZUAY", "CUENCA", "BAÑOS"), (2021, "010152", "AZUAY", "CUENCA", "BANOS VIEJO"),
    (2021, "010153", "AZUAY", "GIRÓN", "SAN JUAN"), (2021, "010154", "AZUAY", "GIRÓN", "SAN JUAN"),
    (2021, None, "AZUAY", "CUENCA", "NULTI"), (2021, " ", "AZUAY", "CUENCA", "NULTI"),
    (2023, "010151", "AZUAY", "CUENCA", "Baños Nuevo"), (2023, "010151", None, "CANTÓN B", "Baños A"),
]


def catalog(spark):
    return spark.createDataFrame(CATALOG, "edition_year int, dpa_parroq string, dpa_despro string, dpa_descan string, dpa_despar string")


def geocoded(spark, rows):
    data = [(dt.datetime(2021, 1, 1), p, c, None, q, "s", "t", p, c, q, code, year, "f.csv") for year, p, c, q, code in rows]
    return spark.createDataFrame(data, geo.GEOCODED_SCHEMA)


def test_codes_are_recovered_only_from_unique_names(spark):
    rows = [
        (2021, "azuay", "cuenca", "banos", None), (2021, "azuay", "cuenca", "banos", None), (2021, "azuay", "cuenca", "cuenca", "999999"),
        (2021, "azuay", "giron", "san juan", None), (2021, "azuay", "cuenca", "nulti", None), (2021, "azuay", None, "banos", None),
        (2022, "azuay", "cuenca", "banos", None), (2023, "azuay", "cuenca", "banos", None), (2023, "azuay", "cuenca", "banos nuevo", None),
    ]
    found = places.recover_codes(geocoded(spark, rows), catalog(spark))
    assert found.columns == [*geo.GEOCODED_COLUMNS, "origen_codigo"]
    assert Counter((r.catalog_year, r.parr_norm, r.DPA_PARROQ, r.origen_codigo) for r in found.collect()) == Counter([
        (2021, "banos", "010151", "nombre"), (2021, "banos", "010151", "nombre"), (2021, "cuenca", "999999", "codigo"),
        (2021, "san juan", None, "ambiguo"), (2021, "nulti", None, "ninguno"), (2021, "banos", None, "ninguno"),
        (2022, "banos", None, "ninguno"), (2023, "banos", None, "ninguno"), (2023, "banos nuevo", "010151", "nombre"),
    ])


def test_suggestions_take_the_closest_names_then_the_smallest_code(spark):
    rows = [(2021, "azuay", "cuenka", "bano", None)] * 2 + [(2021, "azuay", "giron", "san juam", None), (2021, "loja", "loja", "x", None)]
    found = places.suggest_places(places.recover_codes(geocoded(spark, rows), catalog(spark)), catalog(spark))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("azuay", "cuenka", "bano", 2, "010151", "cuenca", "banos", 2),
        ("azuay", "giron", "san juam", 1, "010153", "giron", "san juan", 1),
        ("loja", "loja", "x", 1, None, None, None, None),
    }


def test_official_names_come_from_the_newest_edition(spark):
    fact = geocoded(spark, [(2021, "azuay", "cuenca", "banos a", "010151"), (2021, "p", "c", None, "010151"), (2021, "p", "c", "cuenca", "010150"), (2021, "p", "c", "x", "010150")])
    found = {r.parroquia_escrita: tuple(r) for r in places.with_official_names(geo.fact_from_geocoded(fact), catalog(spark)).collect()}
    assert found["banos a"][1:5] == ("010151", "AZUAY", "CANTÓN B", "Baños A") and found["banos a"][7:] == (2023, "banos a", False)
    assert found[None][9] is None and found["cuenca"][4:] == ("Cuenca", "s", "t", 2021, "cuenca", False) and found["x"][9] is True


def test_accents_go_in_every_script(spark):
    row = spark.createDataFrame([("Άγιος  Йод Ñandú",)], "t string").select(norm("t").alias("n")).first()
    assert row.n == "αγιος иод nandu"
