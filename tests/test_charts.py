"""Chart tables: limits, ties, averages, and published tables."""

from __future__ import annotations

import os

from fareline.plans import charts, checks, loads, reports
from tests.helpers import trip_rows


def test_chart_data_keeps_largest_with_ties_by_dimension(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 7), (5, 9)], "k int, v long")
    got = [tuple(r) for r in charts.chart_data(df, ["k"], "v", 3).collect()]
    assert got == [(2, 9), (5, 9), (4, 7)]


def test_chart_average_is_exact_and_unrounded(spark):
    df = spark.createDataFrame([(1, 1.01), (1, 1.02), (1, 1.02), (2, 3.0)], "k int, v double")
    got = {r.k: r.v for r in charts.chart_data(df, ["k"], "v", 10, how="avg").collect()}
    assert got == {1: 305 / 300, 2: 3.0}


def test_profile_bounds_are_cut_to_seconds(spark):
    rows = [dict(pickup="2002-02-02 02:02:02.750000"), dict(pickup="2038-06-07 16:52:09.999000")]
    r = checks.table_profile(trip_rows(spark, rows)).first()
    assert (r.total_rows, str(r.earliest_trip), str(r.latest_trip)) == (2, "2002-02-02 02:02:02", "2038-06-07 16:52:09")


def test_published_tables_equal_their_charts_and_are_replaced(spark, sf0001, scratch):
    from fareline.sources.landing import LandingTables

    trips = LandingTables(spark, sf0001).trips()
    out = os.path.join(scratch, "dashboards")
    first = {(r.dashboard, r.chart): r.row_count for r in loads.publish_dashboards(trips, out).collect()}
    assert len(first) == 16 and {d for d, _ in first} == {"trip_volume", "fare_analysis", "geographic", "passenger_distance"}
    fewer = trips.where("PULocationID % 2 = 0")
    second = {(r.dashboard, r.chart): r.row_count for r in loads.publish_dashboards(fewer, out).collect()}
    for spec in charts.DASHBOARDS:
        stored = spark.read.parquet(os.path.join(out, spec.dashboard, spec.chart))
        expected = spec.build(reports.REPORTS[spec.report](fewer))
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect())), spec.chart
        assert second[(spec.dashboard, spec.chart)] == stored.count()
