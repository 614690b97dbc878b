"""Analytic reports on hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.plans import analytics, quality
from tests.helpers import trip_rows

D = dt.date


@pytest.fixture(scope="module")
def zones(spark):
    # Made-up zones for the test.
    return spark.createDataFrame(
        [(1, "North", "A", "Boro Zone"), (2, "Port", "B", "Airports"), (3, "Port", "C", "Airports ")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )


def test_monthly_growth_needs_the_previous_calendar_month(spark):
    rows = [dict(pickup="2023-01-05 10:00:00")] * 2 + [dict(pickup="2023-02-05 10:00:00")] * 3 + [dict(pickup="2023-04-05 10:00:00")]
    got = {r.month: (r.trip_count, r.prev_count, r.growth_pct) for r in analytics.monthly_growth(trip_rows(spark, rows)).collect()}
    assert got == {D(2023, 1, 1): (2, None, None), D(2023, 2, 1): (3, 2, 50.0), D(2023, 4, 1): (1, None, None)}


def test_rolling_week_counts_gaps_as_zero(spark):
    rows = [
        dict(pickup="2023-01-01 10:00:00", total_amount=1.01),
        dict(pickup="2023-01-04 10:00:00", total_amount=2.02),
        dict(pickup="2023-01-07 10:00:00", total_amount=3.03),
        dict(pickup="2023-01-08 10:00:00", total_amount=4.04),
    ]
    got = {r.trip_date: r.revenue_7d for r in analytics.rolling_weekly_revenue(trip_rows(spark, rows)).collect()}
    assert got == {D(2023, 1, 1): 1.01, D(2023, 1, 4): 3.03, D(2023, 1, 7): 6.06, D(2023, 1, 8): 9.09}


def test_year_to_date_restarts_each_year(spark):
    rows = [
        dict(pickup="2022-12-05 10:00:00", total_amount=5.0),
        dict(pickup="2023-01-05 10:00:00", total_amount=1.1),
        dict(pickup="2023-03-05 10:00:00", total_amount=2.2),
    ]
    got = {r.month: r.ytd_revenue for r in analytics.cumulative_revenue_by_year(trip_rows(spark, rows)).collect()}
    assert got == {D(2022, 12, 1): 5.0, D(2023, 1, 1): 1.1, D(2023, 3, 1): 3.3}


def test_zone_rank_ties_go_to_smaller_ids(spark):
    rows = [dict(pickup="2023-01-05 10:00:00", PULocationID=z) for z in (7, 7, 3, 3, 9, 5, 5, 5)]
    got = [(r.rank, r.PULocationID, r.trip_count) for r in analytics.zone_monthly_rank(trip_rows(spark, rows), n=3).collect()]
    assert got == [(1, 5, 3), (2, 3, 2), (3, 7, 2)]


def test_nearest_rank_percentiles(spark):
    amounts = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    rows = [dict(pickup="2023-01-05 10:00:00", total_amount=a) for a in amounts]
    r = analytics.fare_percentiles_monthly(trip_rows(spark, rows)).first()
    assert (r.trip_count, r.p50, r.p90, r.p99) == (10, 4.0, 8.0, 100.0)


def test_daily_anomaly_on_a_flat_baseline_with_noise(spark):
    rows = []
    for day in range(1, 29):
        rows += [dict(pickup=f"2019-01-{day:02d} 10:00:00")] * (10 + day % 2)
    rows += [dict(pickup="2019-01-29 10:00:00")] * 40
    got = analytics.daily_count_anomalies(trip_rows(spark, rows)).collect()
    spike = [r for r in got if r.trip_date == D(2019, 1, 29)]
    assert len(spike) == 1 and spike[0].trip_count == 40
    assert spike[0].baseline_mean == 10.5 and spike[0].baseline_std == 0.5
    assert spike[0].z_score == 59.0
    # The day after the spike sees it in its baseline but has no trips: the
    # zero counts as a day, and it lies within three deviations.
    assert all(r.trip_date >= D(2019, 1, 29) for r in got)


def test_airport_trips_count_both_ends(spark, zones):
    rows = [
        dict(pickup="2023-01-05 10:00:00", PULocationID=2, DOLocationID=2, total_amount=10.0),
        dict(pickup="2023-01-05 11:00:00", PULocationID=1, DOLocationID=2, total_amount=20.01),
        dict(pickup="2023-01-05 12:00:00", PULocationID=3, DOLocationID=1, total_amount=30.0),
        dict(pickup="2023-02-05 12:00:00", PULocationID=1, DOLocationID=1, total_amount=30.0),
    ]
    got = [tuple(r) for r in analytics.airport_trips_monthly(trip_rows(spark, rows), zones).collect()]
    # Zone 3's service zone has a trailing blank, so it is not 'Airports'.
    assert got == [(D(2023, 1, 1), 1, 2, 2, 15.0)]


def test_borough_flows_keep_unlisted_ids_as_null(spark, zones):
    rows = [
        dict(pickup="2023-01-05 10:00:00", PULocationID=1, DOLocationID=99, total_amount=1.5),
        dict(pickup="2023-01-05 10:00:00", PULocationID=98, DOLocationID=97, total_amount=2.5),
        dict(pickup="2023-01-05 10:00:00", PULocationID=1, DOLocationID=1, total_amount=3.5),
    ]
    got = {(r.pickup_borough, r.dropoff_borough): (r.trip_count, r.total_revenue) for r in analytics.borough_flow_matrix(trip_rows(spark, rows), zones).collect()}
    assert got == {("North", None): (1, 1.5), (None, None): (1, 2.5), ("North", "North"): (1, 3.5)}
    mix = {(r.pickup_borough, r.payment_method): r.share_pct for r in analytics.payment_mix_by_borough(trip_rows(spark, rows), zones).collect()}
    assert mix == {("North", "Credit Card"): 100.0, (None, "Credit Card"): 100.0}


def test_anomalies_of_billions_of_trips_a_day(spark):
    """28 days of alternating counts, then one far above them."""
    import datetime as dt

    base, step = 3_000_000_000, 1_000_000
    first = dt.date(2023, 1, 1)
    counts = [base + (step if d % 2 else -step) for d in range(28)] + [base + 5 * step]
    daily = spark.createDataFrame([(first + dt.timedelta(d), c) for d, c in enumerate(counts)], "trip_date date, trip_count long")
    rows = analytics.count_anomalies(daily, "2023-01-01", "2023-01-30").collect()
    assert [(r["trip_date"], r["trip_count"], r["baseline_mean"], round(r["z_score"], 6)) for r in rows] == [
        (dt.date(2023, 1, 29), base + 5 * step, float(base), 5.0)
    ]


def lasting(seconds: int, **more) -> dict:
    pickup = dt.datetime(2023, 5, 1, 10)
    return {"pickup": str(pickup), "dropoff": str(pickup + dt.timedelta(seconds=seconds)), **more}


def test_duration_bands_at_their_edges(spark):
    bands = {
        "negative": (-86400, -1),
        "0-5m": (0, 299),
        "5-15m": (300, 899),
        "15-30m": (900, 1799),
        "30-60m": (1800, 3599),
        "1-3h": (3600, 10799),
        "3h+": (10800, 200000),
    }
    # A mean of 0.025 miles is rounded half to even.
    rows = [lasting(s, trip_distance=d) for edges in bands.values() for s, d in zip(edges, (0.02, 0.03))]
    got = [tuple(r) for r in analytics.trip_duration_profile(trip_rows(spark, rows)).collect()]
    assert got == [(band, i + 1, 2, 0.02) for i, band in enumerate(bands)]


def test_speeds_above_the_limit_and_trips_without_time(spark):
    rows = [
        lasting(360, trip_distance=10.0),  # 100 miles an hour exactly is still plausible
        lasting(360, trip_distance=10.01),
        lasting(0, trip_distance=0.01),
        lasting(-5, trip_distance=3.0),
        lasting(0, trip_distance=0.0),
        lasting(60, trip_distance=None),
    ]
    got = analytics.implausible_speed_trips(trip_rows(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2023, 5, 1), 6, 1, 2)]


def test_totals_that_differ_from_their_parts(spark):
    rows = [
        {"total_amount": 10.8},
        {"total_amount": 10.8, "airport_fee": None, "congestion_surcharge": None},
        {"total_amount": 10.81},
        {"total_amount": 5.8},
        {"total_amount": 10.8, "tip_amount": 2.0},
    ]
    trips = trip_rows(spark, [{"pickup": "2023-05-01 10:00:00", **r} for r in rows])
    assert [tuple(r) for r in analytics.fare_component_mismatch(trips).collect()] == [(202305, 5, 3, 7.01)]


def test_vendor_summary_keeps_trips_without_vendor(spark):
    rows = [(1, 0.02, 0.1), (1, 0.03, 0.2), (2, 1.5, -4.0), (None, 2.0, 3.0)]
    trips = trip_rows(
        spark, [{"pickup": "2023-05-31 23:59:59", "VendorID": v, "trip_distance": d, "total_amount": t} for v, d, t in rows]
    )
    month = dt.date(2023, 5, 1)
    got = {tuple(r) for r in analytics.vendor_monthly_summary(trips).collect()}
    assert got == {(month, 1, 2, 0.3, 0.02), (month, 2, 1, -4.0, 1.5), (month, None, 1, 3.0, 2.0)}


def test_corrected_month_is_compared_row_by_row(spark):
    def month(*zones, source_month=202305):
        return trip_rows(spark, [{"pickup": "2023-05-01 10:00:00", "PULocationID": z} for z in zones], source_month)

    original = month(1, 1, 2).union(month(7, source_month=202306))
    got = [tuple(r) for r in quality.redelivery_diff(original, month(1, 3)).collect()]
    # Repeated rows count each time: one of the two copies and zone 2 are gone, zone 3 is new.
    assert got == [(202305, 3, 2, 2, 1, 1)]
