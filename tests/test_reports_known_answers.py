"""Reports on hand-built boundary rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.plans import charts, reports
from tests.helpers import trip_rows

BOUNDARY = [
    dict(pickup="2018-12-31 23:59:59", passenger_count=1.0, trip_distance=1.0, payment_type=1.0, fare_amount=10.0, tip_amount=2.0, total_amount=12.8),
    dict(pickup="2019-01-01 00:00:00", passenger_count=None, trip_distance=0.5, payment_type=None, fare_amount=0.0, tip_amount=1.0, total_amount=5.0),
    dict(pickup="2023-01-01 10:00:00", passenger_count=0.0, trip_distance=2.5, payment_type=1.0, fare_amount=10.0, tip_amount=2.0, total_amount=12.8),
    dict(pickup="2023-01-02 10:00:00", passenger_count=9.0, trip_distance=3.5, payment_type=2.0, fare_amount=4.0, tip_amount=0.0, total_amount=4.99),
    dict(pickup="2023-01-02 10:30:00", passenger_count=10.0, trip_distance=49.6, payment_type=3.0, fare_amount=90.0, tip_amount=9.0, total_amount=100.0),
    dict(pickup="2023-06-15 08:00:00", passenger_count=-1.0, trip_distance=50.0, payment_type=4.0, fare_amount=499.2, tip_amount=0.0, total_amount=500.0),
    dict(pickup="2023-12-31 23:59:59", passenger_count=2.7, trip_distance=0.0, payment_type=0.0, fare_amount=-5.0, tip_amount=0.0, total_amount=-5.8),
    dict(pickup="2024-01-01 00:00:00", passenger_count=1.0, trip_distance=1.0, payment_type=1.0, fare_amount=10.0, tip_amount=2.0, total_amount=12.8),
]


@pytest.fixture(scope="module")
def trips(spark):
    return trip_rows(spark, BOUNDARY)


def test_window_excludes_both_bounds(trips):
    rows = reports.monthly_trips(trips).collect()
    assert sum(r.trip_count for r in rows) == 6
    months = [r.month for r in rows]
    assert dt.date(2018, 12, 1) not in months and dt.date(2024, 1, 1) not in months


def test_monthly_january_2023(trips):
    jan = [r for r in reports.monthly_trips(trips).collect() if r.month == dt.date(2023, 1, 1)][0]
    assert (jan.trip_count, jan.total_revenue, jan.avg_fare, jan.avg_distance) == (3, 117.79, 39.26, 18.53)


def test_payment_methods(trips):
    rows = reports.payment_type_monthly(trips).collect()
    labels = {(r.month, r.payment_method) for r in rows}
    assert (dt.date(2019, 1, 1), "Other") in labels
    assert (dt.date(2023, 12, 1), "Other") in labels
    assert (dt.date(2023, 1, 1), "No Charge") in labels


def test_fare_distribution_buckets(trips):
    got = {r.fare_bucket: (r.bucket_order, r.trip_count, r.avg_tip_pct) for r in reports.fare_distribution(trips).collect()}
    assert got == {"0-5": (1, 1, 0.0), "5-10": (2, 1, None), "10-15": (3, 1, 20.0), "100+": (8, 1, 10.0)}


def test_hourly_patterns_weekdays(trips):
    got = {(r.pickup_hour, r.day_of_week): r.trip_count for r in reports.hourly_patterns(trips).collect()}
    assert got[(10, 7)] == 1
    assert got[(10, 1)] == 2


def test_passenger_analysis(trips):
    got = {r.passengers: r.trip_count for r in reports.passenger_analysis(trips).collect()}
    assert got == {0: 2, 2: 1, 9: 1}


def test_distance_vs_fare_rounds_half_to_even(trips):
    got = {r.distance_miles: r.trip_count for r in reports.distance_vs_fare(trips).collect()}
    assert got == {0.0: 1, 2.0: 1, 4.0: 1, 50.0: 1}


def test_report_row_order(trips):
    months = [r.month for r in reports.monthly_trips(trips).collect()]
    assert months == sorted(months)
    hourly = [(r.day_of_week, r.pickup_hour) for r in reports.hourly_patterns(trips).collect()]
    assert hourly == sorted(hourly)


def test_top_k_ties_go_to_smaller_ids(spark):
    rows = [dict(pickup="2023-03-01 10:00:00", PULocationID=z, DOLocationID=1) for z in (5, 3, 9, 3, 5, 9, 7)]
    top = reports.top_pickup_locations(trip_rows(spark, rows), n=3).collect()
    assert [(r.PULocationID, r.trip_count) for r in top] == [(3, 2), (5, 2), (9, 2)]


def test_empty_input_gives_no_rows(spark, trips):
    empty = trips.limit(0)
    for name, report in reports.REPORTS.items():
        assert report(empty).count() == 0, name


def test_average_fare_by_hour_is_unweighted(spark):
    rows = [
        dict(pickup="2023-01-02 10:00:00", total_amount=10.0),  # Monday
        dict(pickup="2023-01-02 10:10:00", total_amount=10.0),
        dict(pickup="2023-01-02 10:20:00", total_amount=10.0),
        dict(pickup="2023-01-03 10:00:00", total_amount=20.01),  # Tuesday
    ]
    chart = charts.chart_avg_fare_by_hour(reports.hourly_patterns(trip_rows(spark, rows))).collect()
    assert [(r.pickup_hour, r.avg_fare) for r in chart] == [(10, 15.005)]
