"""Reading and writing real files: header drift, CSV and JSON round trips,
stacking drifting tables and incremental reruns.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from sirena.operators import quality
from sirena.plans import geocode as geo
from sirena.sources import exports, sinks, tables


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_exports_bind_columns_by_header(spark, scratch):
    _write(f"{scratch}/2021/emergencias_a.csv", "Fecha;provincia;Canton;Cod_Parroquia;Parroquia\n1/1/2021;AZUAY;CUENCA;10150;CUENCA\n")
    _write(
        f"{scratch}/2021/emergencias_b (1).csv",
        "﻿Fecha;Canton;provincia;Parroquia;Cod_Parroquia;Subtipo;Servicio;\n"
        '2/1/2021;QUITO;PICHINCHA;"QUITO; NORTE";170150;Choque;Tránsito;x\n',
    )
    listing = spark.createDataFrame(
        [
            ("2021/emergencias_a.csv", ["Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia"]),
            ("2021/emergencias_b (1).csv", None),
        ],
        "file_path string, header array<string>",
    )
    rows = {r.source_file: r for r in exports.read_call_exports(spark, scratch, listing).collect()}
    a, b = rows["2021/emergencias_a.csv"], rows["2021/emergencias_b (1).csv"]
    assert (a.provincia, a.canton, a.servicio, a.extra) == ("AZUAY", "CUENCA", None, None)
    assert (b.provincia, b.canton, b.parroquia, b.cod_parroquia) == ("PICHINCHA", "QUITO", "QUITO; NORTE", "170150")
    assert (b.servicio, b.subtipo, b.extra) == ("Tránsito", "Choque", "x")


def test_no_export_is_read_with_more_columns_than_it_has(spark, scratch):
    headers = {
        "2021/emergencias_a.csv": ["Fecha", "provincia"],
        "2021/emergencias_b+c%.csv": ["provincia", "Fecha", ""],
        "2022/emergencias_d.csv": ["Canton", "provincia", "Fecha"],
    }
    for name, header in headers.items():
        _write(f"{scratch}/{name}", f"{';'.join(header)}\n{';'.join(f'of {h}' for h in header)}\n")
    listing = spark.createDataFrame(list(headers.items()), "file_path string, header array<string>")
    calls = exports.read_call_exports(spark, scratch, listing)
    scans = [line for line in calls._jdf.queryExecution().analyzed().toString().splitlines() if "Relation" in line and line.endswith("csv")]
    assert sorted(len(re.findall(r"_[0-9]+#", line)) for line in scans) == [2, 3]
    assert {(r.source_file, r.fecha, r.provincia, r.canton, r.extra) for r in calls.collect()} == {
        ("2021/emergencias_a.csv", "of Fecha", "of provincia", None, None),
        ("2021/emergencias_b+c%.csv", "of Fecha", "of provincia", None, "of "),
        ("2022/emergencias_d.csv", "of Fecha", "of provincia", "of Canton", None),
    }


def test_csv_round_trip_keeps_text(spark, scratch):
    values = [(" lead", "trail ", "a,b", 'say "hi"', "Año"), ("", None, "x", "y", "z")]
    cols = ("c1", "c2", "c3", "c4", "c5")
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
    sinks.write_csv(df, f"{scratch}/out")
    back = sorted(sinks.read_lenient_csv(spark, [f"{scratch}/out"], cols).collect(), key=lambda r: r.c3)
    assert [tuple(r) for r in back] == sorted(values, key=lambda r: r[2])


def test_metadata_json_keeps_non_ascii(spark, scratch):
    record = spark.createDataFrame(
        [(3, [2021, 2022], 2, 1, ["Fecha", "Año", "Año_Mes"])],
        sinks.METADATA_SCHEMA,
    )
    sinks.write_json_record(record, f"{scratch}/meta")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/meta/part-*"))
    assert "Año" in text and "\\u00f1" not in text
    assert sinks.read_json_record(spark, f"{scratch}/meta").first() == record.first()


def _tiny_inputs(spark):
    # Two made-up exports in one year folder and a one-edition catalogue.
    calls = spark.createDataFrame(
        [
            ("2021/emergencias_1.csv", "1/1/2021", "AZUAY", "CUENCA", "10150", "CUENCA", "S", "T", None),
            ("2021/emergencias_1.csv", "1/1/2021", "AZUAY", "CUENCA", "10150", "CUENCA", "S", "T", None),
            ("2021/emergencias_2.csv", "2/1/2021", "PICHINCHA", "QUITO", "999999", "QUITO", "S", "T", None),
            ("2021/notas.csv", "2/1/2021", "PICHINCHA", "QUITO", "170150", "QUITO", "S", "T", None),
        ],
        ", ".join(f"{c} string" for c in tables.LANDED_COLUMNS),
    )
    header = ["Fecha", "provincia", "Canton", "Cod_Parroquia", "Parroquia", "Servicio", "Subtipo"]
    listing = spark.createDataFrame(
        [
            ("2021/emergencias_1.csv", 10, dt.datetime(2021, 2, 1), header),
            ("2021/emergencias_2.csv", 10, dt.datetime(2021, 3, 1), header),
            ("2021/notas.csv", 10, dt.datetime(2021, 3, 1), header),
        ],
        "file_path string, byte_size long, modified_at timestamp_ntz, header array<string>",
    )
    catalog = spark.createDataFrame(
        [(2021, "01", "A", "0101", "C", "010150", "CUENCA", None)],
        "edition_year int, dpa_provin string, dpa_despro string, dpa_canton string, dpa_descan string, "
        "dpa_parroq string, dpa_despar string, dpa_zona string",
    )
    return geo.Inputs(tables.with_null_tokens(calls), listing, catalog)


def test_repeated_calls_are_joined_without_a_forced_broadcast(spark):
    rows = [("2021-01-01", "a", "b", "c", "d", "e")] * 300 + [(None, "a", "b", "c", "d", "e")] * 2 + [("x", "a", "b", "c", "d", "e")]
    calls = spark.createDataFrame(rows, ", ".join(f"{k} string" for k in quality.DUPLICATE_KEY))
    found = quality.flag_duplicates(calls)
    assert "ResolvedHint" not in found._jdf.queryExecution().analyzed().toString()
    assert found.groupBy("veces").count().orderBy("veces").collect() == [(2, 2), (300, 300)]


def test_describing_an_empty_table_gives_every_figure(spark):
    described = quality.describe_table(spark.createDataFrame([], "a string, b timestamp_ntz"))
    assert described.count() == 14
    assert {r.valor for r in described.where("estadistico in ('count', 'null_count')").collect()} == {"0"}
