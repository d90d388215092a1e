"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from sirena.operators import marts, reports
from sirena.operators.cleaning import usable_province
from sirena.plans import geocode as geo
from sirena.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoding_broadcasts_both_dimensions_and_runs_no_python(spark, small_dir):
    plan = _plan(jobs.geocoded_rows(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.count_by_province(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "incident_calls" in line]
    assert scan, plan
    # The province mart needs the province and the code, never the subtype or stray column.
    assert "subtipo" not in scan[0] and "extra" not in scan[0]


def test_all_marts_scan_the_calls_once(spark, small_dir):
    fact = geo.fact(jobs.read_inputs(spark, small_dir))
    plan = _plan(marts.all_marts(fact))
    assert plan.count("FileScan parquet") - plan.count("parish_catalog") - plan.count("export_files") >= 1
    scans_of_calls = [line for line in plan.splitlines() if "FileScan parquet" in line and "incident_calls" in line]
    assert len(scans_of_calls) == 1
    # Printed from the result down to the scan: the calls are counted below the expansion.
    assert "HashAggregate" in plan[plan.index("Expand") :]


def test_dashboard_figures_equal_those_of_the_fact(spark, small_dir):
    fact = geo.fact(jobs.read_inputs(spark, small_dir))
    by_month = marts.count_by_year_month(fact)
    expected = reports.dashboard_kpis(
        marts.dataset_metadata(fact),
        reports.peak_weekday(marts.count_by_weekday(fact)),
        reports.peak_and_trough_month(by_month),
        reports.mean_monthly_count(by_month),
    )
    found = jobs.dashboard_kpis(spark, small_dir)
    assert found.dtypes == expected.dtypes
    assert found.collect() == expected.collect()
    assert "incident_calls" not in _plan(found)  # nothing is counted again


def test_marts_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.count_by_month_province(spark, small_dir))
    assert plan.count("HashAggregate") >= 2


def test_calls_are_not_tested_for_what_chose_their_files(spark, small_dir):
    filters = [line for line in _plan(jobs.count_by_province(spark, small_dir)).splitlines() if "source_file" in line]
    assert filters and not any("incidentes" in line for line in filters)


def test_usable_provinces_are_those_of_normalized_names(spark):
    names = ["Azuay", "0", " 0 ", "10", "", None, "Zona no delimitada", "ZÓNA \t No  Delimitáda ", "zona no delimitada 2"]
    rows = spark.createDataFrame([(n,) for n in names], "p string")
    kept = [r.p for r in rows.where(usable_province(F.col("p"))).collect()]
    assert kept == ["Azuay", "10", "", "zona no delimitada 2"]


def test_province_filter_folds_each_name_once(spark):
    rows = spark.range(1).selectExpr("cast(id as string) as provincia").where(usable_province(F.col("provincia")))
    assert rows._jdf.queryExecution().analyzed().toString().count("translate(") == 1


def test_province_filter_folds_only_names_that_may_be_unusable(spark):
    odd = ["\u00a00", "\t\u017bona no\u00a0delimitada", "\u0301zona no delimitada", "00", "Zamora", "\u00d1ajate"]
    rows = spark.createDataFrame([(n,) for n in odd], "p string").where(usable_province(F.col("p")))
    assert [r.p for r in rows.collect()] == ["00", "Zamora", "\u00d1ajate"]
    # Length says nothing: most long names are ordinary ones.
    assert "length(" not in rows._jdf.queryExecution().analyzed().toString()
