"""Physical plans: pushed filters, pruned columns, top-k, JVM-only work,
and results that do not depend on partitioning or the session time zone."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from pyspark.sql import functions as F

from fareline import jobs
from fareline.functions.expressions import yyyymm
from fareline.plans import loads, reports
from fareline.sinks.store import FILE_ORDER, TripStore
from fareline.sources.landing import LandingTables
from tests.helpers import trip_rows


def with_pickup_month(trips):
    return trips.withColumn("pickup_month", yyyymm("tpep_pickup_datetime"))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return LandingTables(spark, os.path.join(data_root, "sf0.01")).trips()


def test_window_filter_reaches_both_scans(trips):
    plan = plan_text(reports.monthly_trips(trips))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert len(pushed) == 2
    for filters in pushed:
        assert "GreaterThanOrEqual(tpep_pickup_datetime" in filters
        assert "LessThan(tpep_pickup_datetime" in filters


def test_scans_read_only_needed_columns(trips):
    plan = plan_text(reports.top_dropoff_locations(trips))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols == {"tpep_pickup_datetime", "DOLocationID", "total_amount"}


def test_report_views_skip_partitions_outside_their_window(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    made = trip_rows(spark, [{"pickup": "2023-05-01 10:00:00"}, {"pickup": "2001-01-01 10:00:00"}], source_month=202305)
    store.replace_source_months(with_pickup_month(made), [202305])
    loads.register_report_views(spark, store.read_trips(), store.scan_trips())
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_month", plan_text(spark.table("monthly_trips")))
    assert spark.table("trips").count() == 2
    assert [r.trip_count for r in spark.table("monthly_trips").collect()] == [1]


def test_a_single_month_is_stored_in_file_order(spark, tmp_path):
    pickups = [{"pickup": f"2023-05-{1 + i * 7 % 28:02d} 10:00:00", "PULocationID": i * 5 % 11} for i in range(60)]
    made = with_pickup_month(trip_rows(spark, pickups).drop("source_month").withColumn("source_month", F.lit(202305)))
    store = TripStore(spark, str(tmp_path))
    for _ in range(2):  # the first load appends, the second replaces
        assert store.replace_source_months(made, [202305]) == [202305]
        assert store.read_trips().count() == 60
        for file in store.read_trips().inputFiles():
            rows = [tuple(r) for r in spark.read.parquet(file).select(*FILE_ORDER).collect()]
            assert rows == sorted(rows)


def test_top_k_is_planned_without_a_full_sort(trips):
    for report in (reports.top_pickup_locations, reports.top_dropoff_locations, reports.top_routes):
        assert "TakeOrderedAndProject" in plan_text(report(trips))


def test_reports_run_without_python(trips):
    for name, report in reports.REPORTS.items():
        plan = plan_text(report(trips))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "HashAggregate" in plan, name


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf0001):
    baseline = {name: sorted(map(tuple, getattr(jobs, name)(spark, sf0001).collect())) for name in reports.REPORTS}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in reports.REPORTS:
            assert sorted(map(tuple, getattr(jobs, name)(spark, sf0001).collect())) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_counts_share_one_total(spark, sf0001):
    totals = {
        name: sum(r.trip_count for r in getattr(jobs, name)(spark, sf0001).collect())
        for name in ("monthly_trips", "daily_revenue", "payment_type_monthly", "hourly_patterns")
    }
    assert len(set(totals.values())) == 1, totals
