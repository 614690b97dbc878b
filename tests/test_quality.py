"""Quality jobs on hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.plans import quality
from tests.helpers import trip_rows


@pytest.fixture(scope="module")
def zones(spark):
    # Made-up zone names for the test.
    return spark.createDataFrame(
        [(1, "North", "A", "Boro Zone"), (2, "South", "B", "Airports"), (3, "North", "C", "")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )


@pytest.fixture(scope="module")
def trips(spark):
    return trip_rows(
        spark,
        [
            dict(pickup="2023-05-02 10:00:00", PULocationID=1, DOLocationID=2),  # clean
            dict(pickup="2023-05-02 10:00:00", PULocationID=1, DOLocationID=2),  # its copy
            dict(pickup="2018-12-31 23:00:00", PULocationID=1, DOLocationID=2, source_month=202305),
            dict(pickup="2023-05-03 10:00:00", PULocationID=1, DOLocationID=2, total_amount=500.0),
            dict(pickup="2023-05-03 11:00:00", PULocationID=1, DOLocationID=2, trip_distance=0.0, passenger_count=96.0),
            dict(pickup="2023-05-03 12:00:00", dropoff="2023-05-03 11:59:00", PULocationID=264, DOLocationID=2),
            dict(pickup="2023-05-03 13:00:00", PULocationID=1, DOLocationID=300, passenger_count=None),
            dict(pickup="2023-06-01 00:10:00", PULocationID=3, DOLocationID=3, source_month=202305),
        ],
        202305,
    )


def test_quarantine_reasons_in_rule_order(trips, zones):
    clean, bad = quality.split_quarantine(trips, zones)
    assert clean.count() == 3 and bad.count() == 5
    reasons = sorted(tuple(r.reasons) for r in bad.select("reasons").collect())
    assert reasons == sorted(
        [("window",), ("amount",), ("distance", "passengers"), ("duration", "zone"), ("zone",)]
    )
    assert clean.unionByName(bad.drop("reasons")).count() == trips.count()


def test_trip_quality_report_counts(trips, zones):
    row = quality.trip_quality_report(trips, zones).first()
    assert row.source_month == 202305
    assert (row.row_count, row.stray_month, row.outside_window) == (8, 2, 1)
    assert (row.bad_passengers, row.bad_amount, row.bad_distance) == (1, 1, 1)
    assert (row.dropoff_before_pickup, row.unknown_zone, row.repeated_rows) == (1, 2, 1)


def test_duplicates_and_unknown_zones(trips, zones):
    dup = quality.duplicate_trip_rows(trips).first()
    assert (dup.row_count, dup.distinct_rows, dup.extra_copies, dup.repeated_groups) == (8, 7, 1, 1)
    unknown = {r.location_id: (r.pickup_trips, r.dropoff_trips) for r in quality.unknown_location_trips(trips, zones).collect()}
    assert unknown == {264: (1, 0), 300: (0, 1)}


def test_load_run_status_normalises_and_breaks_ties(spark):
    t = dt.datetime
    log = spark.createDataFrame(
        [
            (10, 202301, 1, " Failed", t(2023, 2, 1, 1), t(2023, 2, 1, 2)),
            (11, 202301, 2, "SUCCESS ", t(2023, 2, 1, 3), t(2023, 2, 1, 4)),
            (12, 202302, 1, "success", t(2023, 3, 1, 1), t(2023, 3, 1, 2)),
            (13, 202302, 2, "failed", t(2023, 3, 1, 1), t(2023, 3, 1, 5)),
            (14, 202303, 1, "running", t(2023, 4, 1, 1), None),
        ],
        "run_id long, source_month int, attempt int, status string, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    got = {r.source_month: tuple(r)[1:] for r in quality.load_run_status(log).collect()}
    assert got[202301] == (2, "success", t(2023, 2, 1, 4), False)
    # Equal start times: the larger run id is the last run.
    assert got[202302] == (2, "failed", t(2023, 3, 1, 2), False)
    assert got[202303] == (1, "running", None, True)


def test_landing_file_audit(spark):
    t = dt.datetime
    listing = spark.createDataFrame(
        [
            ("yellow_tripdata_2023-01.parquet", 202301, "current", 10, t(2023, 3, 1), "a", "u"),
            ("yellow_tripdata_2023-01.parquet", 202301, "current", 10, t(2023, 3, 1), "a", "u"),
            ("yellow_tripdata_2023-01.parquet", 202301, "current", 12, t(2023, 9, 1), "b", "u"),
            ("yellow_tripdata_2023-02.parquet", 202302, "current", 0, t(2023, 4, 1), "c", "u"),
        ],
        "file_name string, source_month int, layout string, size_bytes long, delivered_at timestamp_ntz, checksum string, url string",
    )
    trips = spark.createDataFrame([(202301,), (202301,), (202312,)], "source_month int")
    got = {r.source_month: tuple(r)[1:] for r in quality.landing_file_audit(listing, trips).collect()}
    assert got[202301] == ("yellow_tripdata_2023-01.parquet", 2, 3, t(2023, 9, 1), False, 2)
    assert got[202302] == ("yellow_tripdata_2023-02.parquet", 1, 1, t(2023, 4, 1), True, 0)
    assert 202312 not in got


def test_quarantine_tables_hold_every_trip_once(spark, trips, zones, scratch):
    import os

    root = os.path.join(scratch, "checked")
    clean_path, bad_path = quality.write_quarantine(trips, zones, root)
    clean, bad = spark.read.parquet(clean_path), spark.read.parquet(bad_path)
    assert clean.count() + bad.count() == trips.count()
    assert clean.where("size(reasons) > 0").count() == 0
    assert bad.where("size(reasons) = 0").count() == 0
    assert quality.read_checked(spark, root, quarantined=True).count() == bad.count()
    assert "reasons" not in quality.read_checked(spark, root, quarantined=False).columns
    # Nothing quarantined: the quarantined side reads as empty.
    only_clean = os.path.join(scratch, "clean-only")
    quality.write_quarantine(trips.where("PULocationID = 1 AND DOLocationID = 2 AND total_amount < 500 AND trip_distance > 0 AND tpep_pickup_datetime >= '2019-01-01'"), zones, only_clean)
    assert quality.read_checked(spark, only_clean, quarantined=True).count() == 0
