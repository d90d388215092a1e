"""The twelve-call export end to end: CSV file, cleaning, matching, marts.

All names, codes and calls below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sirena.operators import marts, quality
from sirena.plans import geocode as geo
from sirena.sources import exports, tables

EXPORT = """Fecha;provincia;Canton;Cod_Parroquia;Parroquia;Servicio;Subtipo;
5/7/2021;AZUAY;CUENCA;10150;CUENCA;Seguridad Ciudadana;Robo;
5/7/2021;AZUAY;CUENCA;10150;CUENCA;Seguridad Ciudadana;Robo;
06/07/2021; CAÑAR ;LA  TRONCAL;30450.0;LA TRONCAL;Gestión Sanitaria;Caída;
11/7/2021;PICHINCHA;QUITO;170150;QUITO;Tránsito y Movilidad;Choque;x
1/8/2021;PICHINCHA;QUITO;170150;QUITO;;Ruido;
31/2/2021;MANABÍ;BOLÍVAR;130250;CALCETA;Gestión Sanitaria;Caída;
2/8/2021;CARCHI;BOLÍVAR;40250;BOLÍVAR;Seguridad Ciudadana;Robo;
2/8/2021;0;0;0;0;Seguridad Ciudadana;Robo;
3/8/2021;Zona No Delimitada;EL PIEDRERO;900451;EL PIEDRERO;Gestión de Riesgos;Lluvia;
3/8/2021;;;;;Servicio Militar;Apoyo;
4/8/2021;ORELLANA;AGUARICO;;TIPUTINI;Gestión Sanitaria;Fiebre;
4/8/2021;AZUAY;CAMILO PONCE ENRÍQUEZ;0101509;EL CARMEN DE PIJILÍ;Gestión de Riesgos;Lluvia;
"""
HEADER = ["Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo", ""]
CODES = ["010150", "030450", "040250", "130250", "170150", "220254"]


@pytest.fixture()
def inputs(spark, scratch):
    os.makedirs(os.path.join(scratch, "2021"))
    with open(os.path.join(scratch, "2021", "emergencias_2021_07.csv"), "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    listing = spark.createDataFrame(
        [("2021/emergencias_2021_07.csv", len(EXPORT.encode()), None, HEADER)],
        "file_path string, byte_size long, modified_at timestamp_ntz, header array<string>",
    )
    catalog = spark.createDataFrame(
        [(2021, c[:2], "P", c[:4], "C", c, f"PARROQUIA {c}", None) for c in CODES]
        + [(2021, "01", "P", "0101", "C", "010150", "OTRO NOMBRE", None)],
        "edition_year int, dpa_provin string, dpa_despro string, dpa_canton string, dpa_descan string, "
        "dpa_parroq string, dpa_despar string, dpa_zona string",
    )
    landed = exports.read_call_exports(spark, scratch, listing)
    return geo.Inputs(calls=tables.with_null_tokens(landed), listing=listing, catalog=catalog)


def test_counts_through_the_pipeline(inputs):
    assert inputs.calls.count() == 12
    geocoded = geo.geocode(inputs)
    assert geocoded.count() == 9
    fact = geo.fact(inputs)
    assert fact.count() == 7
    cov = quality.coverage(geocoded).first()
    assert (cov.total_registros, cov.georreferenciados, cov.porcentaje_exito) == (9, 7, 77.78)
    unmatched = {r.Cod_Parroquia for r in geocoded.where(F.col("DPA_PARROQ").isNull()).collect()}
    assert unmatched == {None, "0101509"}


def test_marts_of_the_fixture(inputs):
    fact = geo.fact(inputs)
    month = {(r.Ano_Mes, r.provincia): r.Cantidad for r in marts.count_by_month_province(fact).collect()}
    assert sum(v for (m, _), v in month.items() if m == "2021-07") == 4
    assert sum(v for (m, _), v in month.items() if m == "2021-08") == 2
    weekday = {r.DiaSemana: r.Cantidad for r in marts.count_by_weekday(fact).collect()}
    assert weekday == {0: 3, 1: 1, 6: 2}
    province = {r.Provincia: r.Cantidad for r in marts.count_by_province(fact).collect()}
    assert province == {"azuay": 2, "pichincha": 2, "canar": 1, "carchi": 1, "manabi": 1}
    canton = {(r.Canton, r.provincia) for r in marts.count_by_canton(fact).collect()}
    assert len(canton) == 5 and ("bolivar", "manabi") in canton and ("bolivar", "carchi") in canton
    service = {r.Servicio: r.Cantidad for r in marts.count_by_year_service(fact).collect()}
    assert service == {"seguridad ciudadana": 3, "gestion sanitaria": 1, "transito y movilidad": 1}


def test_duplicates_and_repeated_catalogue_code(inputs):
    from sirena.operators.cleaning import clean_calls

    dups = quality.flag_duplicates(clean_calls(inputs.calls)).collect()
    assert len(dups) == 2 and {r.veces for r in dups} == {2}
    # The catalogue lists 010150 twice; no call is multiplied by it.
    assert geo.geocode(inputs).where(F.col("DPA_PARROQ") == "010150").count() == 2


def test_all_marts_single_scan_agrees_with_separate_marts(inputs):
    fact = geo.fact(inputs)
    long_marts = marts.all_marts(fact).collect()
    by = {}
    for r in long_marts:
        by.setdefault(r.mart, {})[(r.key1, r.key2)] = r.Cantidad
    assert by["provincia"] == {(k, None): v for k, v in {"azuay": 2, "pichincha": 2, "canar": 1, "carchi": 1, "manabi": 1}.items()}
    assert by["dia_semana"] == {("0", None): 3, ("1", None): 1, ("6", None): 2}
    assert by["total"] == {(None, None): 7}
    meta = marts.metadata_from_marts(marts.all_marts(fact)).first()
    assert (meta.total_registros, meta.anos, meta.provincias, meta.servicios) == (7, [2021], 5, 3)
