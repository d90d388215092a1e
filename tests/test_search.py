"""Place searches and dashboard selections on a few made-up rows, with the exact result."""

from __future__ import annotations

import datetime as dt

import pytest

from sirena.operators import marts, reports, search

CALLS = [
    (1, "PICHINCHA", "QUITO", "LA FLORESTA"),
    (2, "pichincha", "Quito", "la floresta"),
    (3, "PICHINCHA", "QUITO", "LA FLORESTA ALTA"),
    (4, "PICHINCHA", "QUITO ", "LA FLORESTA"),
    (5, "AZUAY", "CUENCA", "FLORESTA DE LA LUZ"),
    (6, "AZUAY", "CUENCA", None),
    (7, None, "QUITO", "LA FLORESTA"),
    (7, None, "QUITO", "LA FLORESTA"),
]


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame(CALLS, "id int, provincia string, Canton string, Parroquia string")


def ids(rows):
    return sorted(r.id for r in rows.collect())


def test_exact_search_ignores_case_but_not_spaces(calls):
    assert ids(search.find_place_exact(calls, "Pichincha", "quito", "La Floresta")) == [1, 2]
    assert ids(search.find_place_exact(calls, "Pichincha", "quito", "Floresta")) == []


def test_term_search_wants_every_term(calls):
    assert ids(search.find_place_terms(calls, ["FLORESTA", "la"])) == [1, 2, 3, 4, 5, 7, 7]
    assert ids(search.find_place_terms(calls, ["floresta", "luz"])) == [5]
    assert ids(search.find_place_terms(calls, ["%"])) == []
    with pytest.raises(ValueError):
        search.find_place_terms(calls, [])


@pytest.mark.parametrize(
    "parish, expected",
    [
        ("la floresta", [(1, 1), (1, 2)]),  # exact matches hide the looser ones
        ("alta  floresta", [(2, 3)]),
        ("nowhere", []),
        (" ", []),
    ],
)
def test_lookup_falls_back_only_without_exact_matches(calls, parish, expected):
    found = search.lookup_with_fallback(calls, "pichincha", "quito", parish)
    assert sorted((r.nivel, r.id) for r in found.collect()) == expected


def test_catalogue_search_compares_normalized_names(spark):
    names = [("SAN JOSÉ",), ("San  Jose ",), ("SANTA ANA",), (None,)]
    catalog = spark.createDataFrame(names, "dpa_despar string")
    assert {r[0] for r in search.search_catalog(catalog, "san josé", "equals").collect()} >= {"SAN JOSÉ"}
    assert [r[0] for r in search.search_catalog(catalog, "^santa ").collect()] == ["SANTA ANA"]
    with pytest.raises(ValueError):
        search.search_catalog(catalog, "san", "prefix")


def test_series_of_selected_and_top_provinces(spark):
    series = spark.createDataFrame(
        [("2021-01", "A", 5), ("2021-01", "B", 3), ("2021-02", "C", 3), ("2021-02", "D", 1)],
        "Ano_Mes string, provincia string, Cantidad long",
    )
    counts = series.selectExpr("provincia as Provincia", "Cantidad")
    assert sorted(r.provincia for r in reports.selected_province_series(series, ["B", "B", "Z"]).collect()) == ["B"]
    assert reports.selected_province_series(series, []).count() == 0
    # B and C tie for the second place; the name decides.
    assert sorted(r.provincia for r in reports.top_province_series(series, counts, 2).collect()) == ["A", "B"]
    assert reports.top_province_series(series, counts, 0).count() == 0


def test_metadata_of_a_fact(spark):
    schema = "Fecha timestamp, provincia string, Servicio string"
    rows = [(dt.datetime(2022, 5, 1), "A", "x"), (dt.datetime(2020, 1, 1), "B", None), (dt.datetime(2022, 5, 1), "A", "x")]
    one = marts.dataset_metadata(spark.createDataFrame(rows, schema)).first()
    assert (one.total_registros, one.anos, one.primer_ano, one.ultimo_ano, one.provincias, one.servicios) == (
        3, [2020, 2022], 2020, 2022, 2, 1,
    )
    none = marts.dataset_metadata(spark.createDataFrame([], schema)).first()
    assert (none.total_registros, none.anos, none.primer_ano) == (0, [], None)
