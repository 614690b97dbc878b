"""Streaming jobs: restarts, late rows, watermarks and landing deliveries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareline import streaming
from fareline.plans import loads, reports
from fareline.sinks.store import TripStore
from fareline.sources.landing import LandingTables
from fareline.streaming.landing import handle_deliveries
from tests.helpers import trip_rows


_CLOCK = [1_700_000_000]


def _write_file(df, folder: str, name: str, scratch: str) -> None:
    """Write one Parquet file named ``name`` into ``folder``, stamped later
    than every file written before it (the stream reads oldest first)."""
    tmp = os.path.join(scratch, "tmp-" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.replace(os.path.join(tmp, part), target)
    _CLOCK[0] += 100
    os.utime(target, (_CLOCK[0], _CLOCK[0]))


def test_monthly_stream_restart_and_late_rows(spark, scratch):
    land = os.path.join(scratch, "landing")
    jan = trip_rows(spark, [dict(pickup=f"2023-01-{d:02d} 10:00:00", total_amount=10.0 + d) for d in range(1, 6)], 202301)
    feb = trip_rows(
        spark,
        [dict(pickup="2023-02-01 10:00:00", total_amount=7.77), dict(pickup="2023-01-31 23:00:00", total_amount=1.11)],
        202302,
    )
    report = os.path.join(scratch, "report")
    ckpt = os.path.join(scratch, "ckpt")
    _write_file(jan, land, "yellow_tripdata_2023-01.parquet", scratch)
    streaming.start_monthly_report(streaming.trip_stream(spark, [(land, "*.parquet")]), report, ckpt).awaitTermination()
    first = {r.month.month: r.trip_count for r in spark.read.parquet(report).collect()}
    assert first == {1: 5}
    _write_file(feb, land, "yellow_tripdata_2023-02.parquet", scratch)
    # A restart on the same checkpoint picks up only the new file.
    streaming.start_monthly_report(streaming.trip_stream(spark, [(land, "*.parquet")]), report, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(report).collect())
    want = sorted(tuple(r) for r in reports.monthly_trips(jan.unionByName(feb)).collect())
    assert got == want


def test_hourly_watermark_drops_rows_for_closed_hours(spark, scratch):
    land = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "hours")
    ckpt = os.path.join(scratch, "ckpt")
    first = trip_rows(spark, [dict(pickup="2023-03-01 10:15:00"), dict(pickup="2023-03-01 15:10:00")], 202303)
    later = trip_rows(spark, [dict(pickup="2023-03-01 16:30:00")], 202303)
    late = trip_rows(spark, [dict(pickup="2023-03-01 10:40:00"), dict(pickup="2023-03-01 14:30:00")], 202303)
    _write_file(first, land, "a.parquet", scratch)
    _write_file(later, land, "b.parquet", scratch)
    _write_file(late, land, "c.parquet", scratch)
    trips = streaming.trip_stream(spark, [(land, "*.parquet")], max_files_per_trigger=1)
    query = streaming.start_hourly_counts(trips, out, ckpt, lateness="1 hour")
    query.awaitTermination()
    got = {r.hour_start.hour: r.trip_count for r in spark.read.parquet(out).collect()}
    # One file per batch.  Rows are checked against the watermark of the
    # batch before: by the third file it is 15:10 - 1h, so 10:40 (hour 10,
    # already emitted) is dropped while 14:30 still counts; the last
    # watermark (16:30 - 1h) closes hour 14 and leaves hours 15 and 16 open.
    assert got == {10: 1, 14: 1}


def test_landing_loader_resumes_and_replaces_redeliveries(spark, sf0001, scratch):
    land = LandingTables(spark, sf0001)
    listing = land.listing
    schema = listing.schema
    feed = os.path.join(scratch, "listing")
    ordered = listing.orderBy("delivered_at").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(feed, "part1"))
    store = TripStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(feed, "*"))
        streaming.start_landing_loader(stream, store, land, ckpt).awaitTermination()

    run()

    spark.createDataFrame(ordered[half:], schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(feed, "part2"))
    run()
    run()
    expected = LandingTables(spark, sf0001)
    baseline = TripStore(spark, os.path.join(scratch, "baseline"))
    loads.backfill_trip_months(baseline, expected)
    loads.apply_redelivered_months(baseline, expected.conformed_redeliveries())
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(store.read_trips()) == key(baseline.read_trips())
    log = store.read_log()
    assert log.where(F.col("status") == "skipped").count() >= 1


def test_load_new_months_second_run_is_empty(spark, sf0001, scratch):
    land = LandingTables(spark, sf0001)
    store = TripStore(spark, os.path.join(scratch, "store"))
    first = loads.load_new_months(store, land, land.history).collect()
    assert first and all(r.rows_loaded > 0 for r in first)
    again = loads.load_new_months(store, land, land.history).collect()
    assert again == []


def test_file_landing_stream_loads_new_files(spark, scratch):
    from fareline.sources.landing import MonthlyFiles

    land = os.path.join(scratch, "landing")
    jan = trip_rows(spark, [dict(pickup=f"2023-01-{d:02d} 10:00:00") for d in range(1, 4)], 202301).drop("source_month")
    feb = trip_rows(spark, [dict(pickup="2023-02-01 10:00:00"), dict(pickup="2023-01-31 22:00:00")], 202302).drop("source_month")
    apr = trip_rows(spark, [dict(pickup="2023-04-05 10:00:00")], 202304).drop("source_month")
    _write_file(jan, land, "yellow_tripdata_2023-01.parquet", scratch)
    _write_file(feb, land, "yellow_tripdata_2023-02.parquet", scratch)
    # An empty file: the file scan skips zero-length files, so it is never
    # delivered and its month is not touched.
    empty = os.path.join(land, "yellow_tripdata_2023-03.parquet")
    open(empty, "wb").close()
    _CLOCK[0] += 100
    os.utime(empty, (_CLOCK[0], _CLOCK[0]))
    store = TripStore(spark, os.path.join(scratch, "store"))
    source = MonthlyFiles(spark, land)
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        listing = streaming.listing_from_files(spark, land)
        streaming.start_landing_loader(listing, store, source, ckpt).awaitTermination()

    def counts():
        grouped = store.read_trips().groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n"))
        return {r.pickup_month: r.n for r in grouped.collect()}

    run()
    assert counts() == {202301: 4, 202302: 1}
    _write_file(apr, land, "yellow_tripdata_2023-04.parquet", scratch)
    run()
    run()
    assert counts() == {202301: 4, 202302: 1, 202304: 1}
    statuses = {(r.source_month, r.status) for r in store.read_log().collect()}
    assert (202304, "success") in statuses and not any(m == 202303 for m, _ in statuses)


def test_replayed_delivery_batch_changes_nothing(spark, sf0001, scratch):
    from fareline.streaming.landing import handle_deliveries

    land = LandingTables(spark, sf0001)
    batch = land.listing.orderBy("delivered_at").limit(6)
    store = TripStore(spark, os.path.join(scratch, "store"))
    assert handle_deliveries(store, land, batch) > 0
    before = sorted(map(tuple, store.read_trips().select("source_month", "pickup_month", "tpep_pickup_datetime", "total_amount").collect()))
    # The same batch again, as after a restart: every delivery is logged, so
    # nothing is replaced.
    assert handle_deliveries(store, land, batch) == 0
    after = sorted(map(tuple, store.read_trips().select("source_month", "pickup_month", "tpep_pickup_datetime", "total_amount").collect()))
    assert before == after


def test_streams_do_not_depend_on_the_number_of_files(spark, scratch):
    """Files of different years in any order: no trip counts as late."""
    from fareline.streaming import start_hourly_counts, trip_stream

    counts = []
    for parts in (1, 3):
        folder = f"{scratch}/trips-{parts}"
        for k in range(parts):
            years = (2021, 2019, 2020)[k::parts]
            rows = [{"pickup": f"{y}-05-0{d} 10:00:00"} for y in years for d in range(1, 5)]
            trip_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        out = f"{scratch}/counts-{parts}"
        start_hourly_counts(trip_stream(spark, [(folder, "*.parquet")]), out, f"{scratch}/check-{parts}").awaitTermination()
        counts.append(sorted(map(tuple, spark.read.parquet(out).collect())))
    assert counts[0] == counts[1] and len(counts[0]) >= 11


def test_an_older_delivery_never_replaces_a_newer_one(spark, sf0001, scratch):
    land = LandingTables(spark, sf0001)
    store = TripStore(spark, scratch)
    month = land.listing.where("source_month = 202206")
    times = sorted(r[0] for r in month.select("delivered_at").distinct().collect())
    for time in reversed(times):
        handle_deliveries(store, land, month.where(month["delivered_at"] == time))
    corrected = spark.read.parquet(f"{sf0001}/trip_redeliveries.parquet").where("source_month = 202206").count()
    assert store.read_trips().count() == corrected
    assert {r["status"] for r in store.read_log().collect()} == {"success", "skipped"}


def test_listed_month_without_rows_is_logged_as_failed(spark, sf0001, scratch):
    land = LandingTables(spark, sf0001)
    store = TripStore(spark, scratch)
    listed = land.listing.where("source_month = 202404").selectExpr("source_month", "file_name", "delivered_at", "10L AS size_bytes")
    handle_deliveries(store, land, listed)
    handle_deliveries(store, land, listed)
    assert sorted((r["attempt"], r["status"]) for r in store.read_log().collect()) == [(1, "failed"), (2, "failed")]
