"""The trip store over time: first filling, exact scans, merged files, loads that stop halfway, and the daily summary."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareline import jobs
from fareline.plans import loads
from fareline.sinks.store import TripStore
from fareline.sinks.summary import DailySummary, changed_dates, summarise
from fareline.sources.landing import LandingTables
from fareline.sources.trips import conform
from tests.helpers import trip_rows


class Stopped(RuntimeError):
    """Stands for a run that ends halfway."""


def stop(*args, **kwargs):
    raise Stopped


def stored(spark, rows: list[dict], month: int):
    return conform(trip_rows(spark, rows, source_month=month))


def files(path: str) -> dict[str, float]:
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def rows_of(store: TripStore) -> Counter:
    return Counter(map(tuple, store.read_trips().collect()))


def test_a_scan_opens_only_months_of_the_period(spark, scratch):
    store = TripStore(spark, scratch)
    rows = [{"pickup": p} for p in ("2023-11-30 23:59:59", "2023-12-01 00:00:00", "2023-12-31 23:59:59.9", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-02 08:00:00")]
    store.append_months(stored(spark, rows, 202312))

    def opened(start: str, end: str) -> set[str]:
        scan = store.scan_trips(start, end)
        return {r[0].split("pickup_month=")[1][:6] for r in scan.select(F.input_file_name()).distinct().collect()}

    assert opened("2019-01-01 00:00:00", "2024-01-01 00:00:00") == {"202311", "202312"}
    assert "<= 202312" in store.scan_trips()._jdf.queryExecution().toString()
    whole = Counter(map(tuple, store.scan_trips("2023-12-01 00:00:00", "2024-01-02 00:00:00").collect()))
    parts = [("2023-12-01 00:00:00", "2023-12-15 12:00:00"), ("2023-12-15 12:00:00", "2024-01-01 00:00:00"), ("2024-01-01 00:00:00", "2024-01-02 00:00:00")]
    assert sum((Counter(map(tuple, store.scan_trips(*p).collect())) for p in parts), Counter()) == whole
    assert whole.total() == 4


def test_the_warehouse_is_filled_once_and_reports_its_columns(spark, odd_dir, scratch):
    land, store = LandingTables(spark, odd_dir), TripStore(spark, scratch)
    loaded = loads.initialise_warehouse(store, land, land.zones)
    before = files(scratch)
    assert loaded and loads.initialise_warehouse(store, land, land.zones) == [] and files(scratch) == before
    report = {(r["table_name"], r["column_name"]): r for r in loads.column_report(store).collect()}
    assert len(report) == 25
    n_trips = land.trips().count()
    for (table, column), r in report.items():
        assert r["row_count"] == (n_trips if table == "trips" else land.zones.count())
        assert r["null_count"] == 0 or r["nullable"], column
    nullable = {c for (_, c), r in report.items() if r["nullable"]}
    assert nullable == {"passenger_count", "RatecodeID", "store_and_fwd_flag", "payment_type", "congestion_surcharge", "airport_fee"}
    assert [report["trips", c]["position"] for c in ("VendorID", "source_month", "pickup_month")] == [1, 20, 21]
    assert report["trips", "tpep_pickup_datetime"]["column_type"] == "timestamp_ntz"
    assert report["trips", "passenger_count"]["null_count"] == land.trips().where("passenger_count is null").count()


def test_a_month_without_a_logged_success_is_loaded_again(spark, sf0001, scratch, monkeypatch):
    land, store = LandingTables(spark, sf0001), TripStore(spark, scratch)
    monkeypatch.setattr(TripStore, "append_log", stop)
    with pytest.raises(Stopped):
        loads.initialise_warehouse(store, land, land.zones, 202301, 202303)
    monkeypatch.undo()
    assert loads.initialise_warehouse(store, land, land.zones, 202301, 202303) == [202301, 202302, 202303]
    assert store.read_trips().count() == land.range_content(202301, 202303).count()


@pytest.fixture()
def scattered(spark, scratch) -> TripStore:
    """A store with three files in one partition and one in two others."""
    store = TripStore(spark, scratch)
    for day in ("03", "02", "01"):
        store.append_source_month(stored(spark, [{"pickup": f"2023-05-{day} 10:00:00", "PULocationID": int(day) % 2}] * 2, 202305).coalesce(1), 202305)
    store.append_source_month(stored(spark, [{"pickup": "2023-04-30 23:00:00"}], 202305), 202305)
    store.append_source_month(stored(spark, [{"pickup": "2023-06-30 23:00:00"}], 202306), 202306)
    return store


def test_only_scattered_partitions_are_merged(spark, scattered):
    rows, before = rows_of(scattered), files(scattered.trips_path)
    report = {tuple(r)[:2]: tuple(r)[2:] for r in loads.compact_trip_store(scattered).collect()}
    assert report == {(202305, 202304): (1, 1, 1), (202305, 202305): (6, report[202305, 202305][1], 1), (202306, 202306): (1, 1, 1)}
    assert report[202305, 202305][1] >= 3 and rows_of(scattered) == rows
    kept = {p: t for p, t in before.items() if "source_month=202305/pickup_month=202305" not in p}
    after = files(scattered.trips_path)
    assert kept.items() <= after.items() and len(after) == 3
    (merged,) = after.keys() - kept.keys()
    order = [(r["PULocationID"], r["tpep_pickup_datetime"]) for r in spark.read.parquet(merged).collect()]
    assert order == sorted(order)
    again = {tuple(r)[:2]: tuple(r)[3:] for r in loads.compact_trip_store(scattered).collect()}
    assert set(again.values()) == {(1, 1)} and files(scattered.trips_path) == after


def test_a_stopped_merge_loses_and_doubles_nothing(spark, scattered, monkeypatch):
    rows = rows_of(scattered)
    monkeypatch.setattr(TripStore, "_finish", stop)
    with pytest.raises(Stopped):
        scattered.compact()
    # As after a stop between removing a partition's files and putting the new ones there.
    scattered._empty_partition(202305, 202305)
    spark.catalog.refreshByPath(scattered.trips_path)
    assert rows_of(TripStore(spark, scattered.root)) == rows
    monkeypatch.undo()
    scattered.append_source_month(stored(spark, [{"pickup": "2023-05-09 10:00:00"}], 202305), 202305)
    assert rows_of(scattered).total() == rows.total() + 1 and rows <= rows_of(scattered)
    assert scattered._unfinished_compactions() == []


def test_a_stopped_load_goes_on_with_the_months_left(spark, scratch, monkeypatch):
    months = [202301, 202302, 202303]
    t = dt.datetime
    listing = spark.createDataFrame([(f"{m}", m, 9, t(2023, 5, 1)) for m in months], "file_name string, source_month int, size_bytes long, delivered_at timestamp_ntz")
    history = spark.createDataFrame([(1, 202302, "failed", t(2023, 5, 2)), (2, 202302, "failed", t(2023, 5, 3))], "run_id long, source_month int, status string, started_at timestamp_ntz")
    content = stored(spark, [{"pickup": f"2023-0{i}-02 10:00:00", "source_month": m} for i, m in enumerate(months, 1)], None)

    class Source:
        def months_content(self, wanted, corrected=False):
            return content.join(wanted.select("source_month"), "source_month", "left_semi").select(*content.columns)

    monkeypatch.setattr(loads, "MONTHS_AT_ONCE", 1)
    store, replace = TripStore(spark, scratch), TripStore.replace_source_months
    written = []

    def second_write_stops(self, rows, *args, **kwargs):
        written.append(sorted(r[0] for r in rows.select("source_month").distinct().collect()))
        if len(written) == 2:
            raise Stopped
        return replace(self, rows, *args, **kwargs)

    monkeypatch.setattr(TripStore, "replace_source_months", second_write_stops)
    with pytest.raises(Stopped):
        loads.load_new_months(store, Source(), history, listing)
    found = loads.load_new_months(store, Source(), history, listing).collect()
    assert written == [[202301], [202302], [202302], [202303]]
    assert [(r["source_month"], r["rows_loaded"]) for r in found] == [(202302, 1), (202303, 1)]
    log = {(r["source_month"], r["attempt"], r["status"]) for r in store.read_log().collect() if r["status"] != "running"}
    assert log == {(202301, 1, "success"), (202302, 3, "failed"), (202302, 4, "success"), (202303, 1, "success")}


def test_corrections_touch_only_the_dates_they_change(spark, scratch):
    rows = [{"pickup": f"2023-01-{day:02d} 10:00:00", "source_month": 202301} for day in (1, 1, 2, 3, 4)]
    rows += [{"pickup": "2023-01-04 11:00:00", "source_month": 202302}, {"pickup": "2023-02-05 11:00:00", "source_month": 202302}]
    corrected = [{"pickup": f"2023-01-{day:02d} 10:00:00", "source_month": 202301} for day in (1, 1, 4, 4)] + [{"pickup": "2023-02-05 09:00:00", "source_month": 202301}]
    trips, new = trip_rows(spark, rows), trip_rows(spark, corrected)
    assert {r[0].isoformat() for r in changed_dates(trips.where("source_month = 202301"), new).collect()} == {"2023-01-02", "2023-01-03", "2023-01-04", "2023-02-05"}
    summary = DailySummary(spark, scratch)
    summary.build(trips)
    before = files(scratch)
    after = summary.apply_corrections(trips, new)
    expected = Counter(map(tuple, summarise(after).collect()))
    assert Counter(map(tuple, summary.read().collect())) == expected
    assert {str(r["trip_date"]): r["trip_count"] for r in summary.read().collect()} == {"2023-01-01": 2, "2023-01-04": 3, "2023-02-05": 2}
    first = {p: t for p, t in before.items() if "2023-01-01" in p}
    assert first and first.items() <= files(scratch).items()
    summary.apply_corrections(trips, new)
    assert Counter(map(tuple, summary.read().collect())) == expected
    now = files(scratch)
    summary.apply_corrections(after, new)
    assert files(scratch) == now


def test_merging_a_store_filled_in_several_appends(spark, sf0001):
    report = jobs.compact_trip_store(spark, sf0001).collect()
    assert sum(r["row_count"] for r in report) == LandingTables(spark, sf0001).trips().count()
    assert all(r["files_after"] == 1 <= r["files_before"] for r in report) and any(r["files_before"] > 1 for r in report)
