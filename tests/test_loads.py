"""Load jobs against monthly files written by the tests themselves."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.plans import checks, loads, reports
from fareline.sinks.store import MissingMonthError, TripStore
from fareline.sources.landing import MonthlyFiles
from fareline.sources.trips import trip_file_name
from fareline.sources.zones import read_zone_csv
from tests.helpers import trip_rows

BASE = {
    "VendorID": pa.int32(),
    "tpep_pickup_datetime": pa.timestamp("us"),
    "tpep_dropoff_datetime": pa.timestamp("us"),
    "passenger_count": pa.float64(),
    "trip_distance": pa.float64(),
    "RatecodeID": pa.float64(),
    "store_and_fwd_flag": pa.string(),
    "PULocationID": pa.int32(),
    "DOLocationID": pa.int32(),
    "payment_type": pa.float64(),
    "fare_amount": pa.float64(),
    "extra": pa.float64(),
    "mta_tax": pa.float64(),
    "tip_amount": pa.float64(),
    "tolls_amount": pa.float64(),
    "improvement_surcharge": pa.float64(),
    "total_amount": pa.float64(),
    "congestion_surcharge": pa.float64(),
    "airport_fee": pa.float64(),
}


def trip(pickup: str, zone: int = 10, **extra) -> dict:
    start = dt.datetime.fromisoformat(pickup)
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + dt.timedelta(minutes=12),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": zone,
        "DOLocationID": 20,
        "payment_type": 1.0,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
    }
    row.update(extra)
    return row


def write_month(folder: str, month: int, rows: list[dict], types: dict | None = None, drop=(), rename=None, order=None):
    types = dict(BASE if types is None else types)
    for c in drop:
        types.pop(c)
    cols = order or list(types)
    arrays = {}
    for c in cols:
        src = c
        if rename and c in rename.values():
            src = [k for k, v in rename.items() if v == c][0]
        arrays[c] = pa.array([r.get(src) for r in rows], type=types.get(c) or types[src])
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(arrays), os.path.join(folder, trip_file_name(month)))


def month_counts(store: TripStore) -> dict[int, int]:
    return {
        r.pickup_month: r.n
        for r in store.read_trips().groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n")).collect()
    }


def test_missing_nullable_and_required_columns(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202301, [trip("2023-01-05 10:00:00", VendorID=None)], drop=("airport_fee", "congestion_surcharge", "improvement_surcharge"))
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, MonthlyFiles(spark, land), 202301)
    row = store.read_trips().first()
    assert row.airport_fee is None and row.congestion_surcharge is None
    assert row.improvement_surcharge == 0.0 and row.VendorID == 0


def test_type_and_name_drift(spark, scratch):
    land = os.path.join(scratch, "landing")
    legacy = dict(BASE)
    legacy.update({"passenger_count": pa.int64(), "VendorID": pa.int64(), "PULocationID": pa.int64(), "ehail_fee": pa.float64()})
    legacy.pop("airport_fee")
    legacy["Airport_fee"] = pa.float64()
    rows = [dict(trip("2019-01-03 08:00:00", airport_fee=1.25, passenger_count=2), Airport_fee=1.25, ehail_fee=None)]
    order = ["DOLocationID", "Airport_fee", "ehail_fee"] + [c for c in legacy if c not in ("DOLocationID", "Airport_fee", "ehail_fee")]
    write_month(land, 201901, rows, types=legacy, order=order)
    write_month(land, 201902, [trip("2019-02-03 08:00:00", passenger_count=3.0, congestion_surcharge=None)])
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.backfill_trip_months(store, MonthlyFiles(spark, land), 201901, 201902)
    df = store.read_trips()
    assert dict(df.dtypes)["passenger_count"] == "double"
    assert "ehail_fee" not in df.columns and "Airport_fee" not in df.columns
    got = {r.source_month: (r.passenger_count, r.airport_fee) for r in df.collect()}
    assert got == {201901: (2.0, 1.25), 201902: (3.0, 0.0)}


def test_subsecond_pickup_is_cut_to_seconds(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202303, [trip("2023-03-04 10:00:00.900000")])
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, MonthlyFiles(spark, land), 202303)
    assert store.read_trips().first().tpep_pickup_datetime == dt.datetime(2023, 3, 4, 10, 0, 0)


def test_stray_rows_any_order_and_rerun(spark, scratch):
    land = os.path.join(scratch, "landing")
    jan = [trip(f"2023-01-{d:02d} 09:00:00") for d in range(1, 6)]
    feb = [trip(f"2023-02-{d:02d} 09:00:00") for d in range(1, 5)] + [trip("2023-01-31 23:00:00")]
    write_month(land, 202301, jan)
    write_month(land, 202302, feb)
    source = MonthlyFiles(spark, land)
    for order in ([202301, 202302], [202302, 202301], [202301, 202302, 202302, 202301]):
        store = TripStore(spark, os.path.join(scratch, "store-" + "-".join(map(str, order))))
        for m in order:
            loads.load_trip_month(store, source, m)
        assert month_counts(store) == {202301: 6, 202302: 4}
    # The load reports the stored count for its pickup month, from every file.
    assert loads.load_trip_month(store, source, 202301) == 6
    # A corrected February without the stray trip.
    write_month(land, 202302, [trip(f"2023-02-{d:02d} 09:00:00") for d in range(1, 5)])
    loads.load_trip_month(store, source, 202302)
    assert month_counts(store) == {202301: 5, 202302: 4}


def test_backfill_equals_month_by_month_and_is_idempotent(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202301, [trip("2023-01-02 09:00:00", zone=z) for z in (5, 3, 9)] * 2)
    write_month(land, 202302, [trip("2023-02-02 09:00:00"), trip("2023-01-30 09:00:00")])
    write_month(land, 202303, [trip("2023-03-02 09:00:00")])
    source = MonthlyFiles(spark, land)
    one = TripStore(spark, os.path.join(scratch, "one"))
    loads.backfill_trip_months(one, source, 202301, 202303)
    loads.backfill_trip_months(one, source, 202301, 202303)
    each = TripStore(spark, os.path.join(scratch, "each"))
    for m in (202303, 202301, 202302):
        loads.load_trip_month(each, source, m)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(one.read_trips()) == key(each.read_trips())
    assert one.read_trips().count() == 9
    assert set(one.partitions()) == {(202301, 202301), (202302, 202302), (202302, 202301), (202303, 202303)}


def test_rows_sorted_within_files(spark, scratch):
    land = os.path.join(scratch, "landing")
    rows = [trip(f"2023-04-{d:02d} {h:02d}:00:00", zone=z) for d in (3, 1, 2) for h in (5, 1) for z in (7, 2, 9)]
    write_month(land, 202304, rows)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, MonthlyFiles(spark, land), 202304)
    for root, _, files in os.walk(store.trips_path):
        for f in files:
            if f.endswith(".parquet"):
                t = pq.read_table(os.path.join(root, f)).to_pylist()
                keys = [(r["PULocationID"], r["tpep_pickup_datetime"]) for r in t]
                assert keys == sorted(keys)


def test_missing_file_fails_before_deleting(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202305, [trip("2023-05-02 09:00:00")])
    source = MonthlyFiles(spark, land)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, source, 202305)
    os.remove(os.path.join(land, trip_file_name(202305)))
    with pytest.raises(MissingMonthError):
        loads.load_trip_month(store, source, 202305)
    assert store.read_trips().count() == 1


def test_empty_file_fails_before_deleting(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202306, [trip("2023-06-02 09:00:00")])
    source = MonthlyFiles(spark, land)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, source, 202306)
    write_month(land, 202306, [])
    with pytest.raises(MissingMonthError):
        loads.load_trip_month(store, source, 202306)
    assert store.read_trips().count() == 1


def test_append_drop_and_dedup(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202307, [trip("2023-07-02 09:00:00"), trip("2023-06-30 09:00:00")])
    source = MonthlyFiles(spark, land)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.append_trip_month(store, source, 202307)
    loads.append_trip_month(store, source, 202307)
    assert store.read_trips().count() == 4
    loads.dedup_stored_trips(store)
    assert store.read_trips().count() == 2
    loads.dedup_stored_trips(store)
    assert store.read_trips().count() == 2
    loads.drop_trip_month(store, 202307)
    loads.drop_trip_month(store, 202307)
    loads.drop_trip_month(store, 201001)
    assert month_counts(store) == {202306: 1}


def test_zone_csv_by_header_and_rerun(spark, scratch):
    # Made-up zone names for the test.
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Zone,service_zone,LocationID,Borough\n')
        fh.write('"Harbor, North",N/A,2,Eastbank\n')
        fh.write('" Café Row ",,1,"Westfield"\n')
    store = TripStore(spark, os.path.join(scratch, "store"))
    for _ in range(2):
        assert loads.refresh_zones(store, read_zone_csv(spark, path)) == 2
    rows = [tuple(r) for r in store.read_zones().collect()]
    assert rows == [(1, "Westfield", " Café Row ", ""), (2, "Eastbank", "Harbor, North", "N/A")]


def test_empty_store(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    assert store.create_tables() == ["trips", "zones", "load_log"]
    assert store.create_tables() == []
    assert store.read_zones().count() == 0 and store.read_log().count() == 0
    trips = store.read_trips()
    for report in reports.REPORTS.values():
        assert report(trips).count() == 0
    profile = checks.table_profile(trips).first()
    assert (profile.total_rows, profile.earliest_trip, profile.latest_trip) == (0, None, None)
    assert checks.month_row_count(trips, 202301).first().trip_count == 0


def test_scan_prunes_partitions(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202308, [trip("2023-08-02 09:00:00")])
    write_month(land, 202401, [trip("2024-01-02 09:00:00")])
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.backfill_trip_months(store, MonthlyFiles(spark, land), 202308, 202401)
    scan = store.scan_trips()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        scan.explain(mode="formatted")
    plan = out.getvalue()
    assert re.search(r"PartitionFilters: \[[^\n]*pickup_month", plan)
    assert scan.count() == 1


def test_storage_footprint_matches_file_system(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202309, [trip("2023-09-02 09:00:00")] * 3)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, MonthlyFiles(spark, land), 202309)
    row = checks.storage_footprint(spark, store.trips_path).first()
    sizes = [
        os.path.getsize(os.path.join(r, f))
        for r, _, fs in os.walk(store.trips_path)
        for f in fs
        if f.endswith(".parquet") and not f.startswith(".")
    ]
    assert (row.total_bytes, row.file_count) == (sum(sizes), len(sizes))


def test_report_views_take_sql_parameters(spark, sf0001):
    from fareline.sources.landing import LandingTables

    trips = LandingTables(spark, sf0001).trips()
    names = loads.register_report_views(spark, trips)
    assert names[0] == "trips" and len(names) == 11
    got = loads.query_reports(
        spark, "SELECT count(*) AS n FROM monthly_trips WHERE month >= :m", m=dt.date(2023, 1, 1)
    ).first().n
    want = reports.monthly_trips(trips).where(F.col("month") >= dt.date(2023, 1, 1)).count()
    assert got == want
    summary = {r.view_name: r.row_count for r in loads.report_view_summary(spark, names).collect()}
    assert summary["monthly_trips"] == reports.monthly_trips(trips).count()


def test_rows_per_stored_file_add_up(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202310, [trip("2023-10-02 09:00:00"), trip("2023-09-30 09:00:00"), trip("2023-10-03 09:00:00")])
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.load_trip_month(store, MonthlyFiles(spark, land), 202310)
    per_file = checks.file_row_counts(store.read_trips()).collect()
    assert sum(r.row_count for r in per_file) == 3
    assert {r.file_path.split("pickup_month=")[1].split("/")[0] for r in per_file} == {"202309", "202310"}


def test_load_new_months_from_monthly_files(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_month(land, 202301, [trip("2023-01-02 09:00:00")] * 2)
    write_month(land, 202302, [trip("2023-02-02 09:00:00")])
    write_month(land, 202303, [trip("2023-03-02 09:00:00")] * 3)
    t = dt.datetime
    listing = spark.createDataFrame(
        [
            (trip_file_name(202301), 202301, "current", 100, t(2023, 2, 5), "a", "u"),
            (trip_file_name(202302), 202302, "current", 100, t(2023, 3, 5), "b", "u"),
            (trip_file_name(202303), 202303, "current", 100, t(2023, 4, 5), "c", "u"),
            (trip_file_name(202304), 202304, "current", 0, t(2023, 5, 5), "d", "u"),
        ],
        "file_name string, source_month int, layout string, size_bytes long, delivered_at timestamp_ntz, checksum string, url string",
    )
    history = spark.createDataFrame(
        [
            (1, 202301, 1, " Success", t(2023, 2, 6), t(2023, 2, 6, 1)),
            (2, 202302, 1, "failed", t(2023, 3, 6), t(2023, 3, 6, 1)),
            (3, 202303, 1, "success", t(2023, 4, 1), t(2023, 4, 1, 1)),
        ],
        "run_id long, source_month int, attempt int, status string, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    store = TripStore(spark, os.path.join(scratch, "store"))
    source = MonthlyFiles(spark, land)
    got = [(r.source_month, r.rows_loaded) for r in loads.load_new_months(store, source, history, listing).collect()]
    # January succeeded after its delivery; March's success predates it;
    # April is an empty delivery.
    assert got == [(202302, 1), (202303, 3)]
    assert loads.load_new_months(store, source, history, listing).collect() == []
    skipped = store.read_log().where(F.col("status") == "skipped").select("source_month").collect()
    assert [r.source_month for r in skipped] == [202304]


def test_reports_on_the_store_equal_reports_on_the_landing_tables(spark, sf0001, scratch):
    from fareline.sources.landing import LandingTables

    land = LandingTables(spark, sf0001)
    store = TripStore(spark, os.path.join(scratch, "store"))
    loads.backfill_trip_months(store, land)
    for name, report in reports.REPORTS.items():
        stored = sorted(map(tuple, report(store.scan_trips()).collect()))
        landed = sorted(map(tuple, report(land.trips()).collect()))
        assert stored == landed, name


def test_backfill_fails_on_a_damaged_monthly_file(spark, scratch):
    """The February file is deliberately corrupted for the test."""
    for month in ("2023-01", "2023-03"):
        rows = trip_rows(spark, [{"pickup": f"{month}-05 10:00:00"}]).drop("source_month")
        rows.write.parquet(f"{scratch}/in/yellow_tripdata_{month}.parquet")
    source, store = MonthlyFiles(spark, f"{scratch}/in"), TripStore(spark, f"{scratch}/store")
    assert source.range_content(202301, 202304).count() == 2
    with open(f"{scratch}/in/yellow_tripdata_2023-02.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(MissingMonthError):
        loads.backfill_trip_months(store, source, 202301, 202303)
    assert not store.partitions([202301, 202303])
