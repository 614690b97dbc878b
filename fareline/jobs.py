"""Every fareline job as a function of ``(spark, landing_dir)``.

``landing_dir`` is a folder of landing tables (see ``fareline.sources.landing``).
Each function reads what it needs from there and returns a DataFrame; jobs
that write (loads, publishing, quarantine) write into a new folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import streaming
from fareline.functions.expressions import DEFAULT_END, DEFAULT_START
from fareline.plans import analytics, charts, checks, deliveries, loads, models, monthly_run, movements, public_figures, quality, reports
from fareline.session import table_path, work_path
from fareline.sinks.store import TripStore
from fareline.sinks.summary import DailySummary
from fareline.sources.landing import CURRENT, LEGACY, LISTING, LandingTables
from fareline.sources.trips import conform


def _trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    return LandingTables(spark, landing_dir).trips()


# Reports ----------------------------------------------------------------------


def monthly_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, revenue, average charge and distance per pickup month."""
    return reports.monthly_trips(_trips(spark, landing_dir))


def daily_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, revenue and tips per pickup date."""
    return reports.daily_revenue(_trips(spark, landing_dir))


def payment_type_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips and revenue per pickup month and payment method."""
    return reports.payment_type_monthly(_trips(spark, landing_dir))


def fare_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips and mean tip percentage per bucket of charged amount."""
    return reports.fare_distribution(_trips(spark, landing_dir))


def hourly_patterns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, average charge and tip per pickup hour and weekday (Monday 1)."""
    return reports.hourly_patterns(_trips(spark, landing_dir))


def top_pickup_locations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``n`` pickup zones with most trips; ties go to the smaller id."""
    return reports.top_pickup_locations(_trips(spark, landing_dir))


def top_dropoff_locations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``n`` dropoff zones with most trips; ties go to the smaller id."""
    return reports.top_dropoff_locations(_trips(spark, landing_dir))


def top_routes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``n`` directed (pickup, dropoff) zone pairs with most trips."""
    return reports.top_routes(_trips(spark, landing_dir))


def passenger_analysis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips, distance, charge and tip per passenger count."""
    return reports.passenger_analysis(_trips(spark, landing_dir))


def distance_vs_fare(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average charge and tip per whole-mile distance over plausible trips."""
    return reports.distance_vs_fare(_trips(spark, landing_dir))


# Load checks --------------------------------------------------------------------


def month_row_count(spark: SparkSession, landing_dir: str, month_key: int = checks.DEFAULT_CHECK_MONTH) -> DataFrame:
    """Trips picked up in calendar month ``month_key``, from any file."""
    return checks.month_row_count(_trips(spark, landing_dir), month_key)


def table_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total trips and earliest and latest pickup, cut to whole seconds; no date
    window, so absurd dates count too. Empty input gives 0 and NULLs."""
    return checks.table_profile(_trips(spark, landing_dir))


def trip_row_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row: ``row_count``."""
    return checks.row_count(_trips(spark, landing_dir))


def zone_row_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row: ``row_count``."""
    return checks.row_count(LandingTables(spark, landing_dir).zones)


def partition_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows per (source_month, pickup_month) pair; sums to the trip count."""
    return checks.partition_row_counts(_trips(spark, landing_dir))


# Charts ----------------------------------------------------------------------------


def _chart(name: str):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        return charts.chart_from_trips(_trips(spark, landing_dir), name)

    job.__name__ = name
    job.__doc__ = charts.CHARTS[name].build.__doc__
    return job


chart_monthly_trip_count = _chart("chart_monthly_trip_count")
chart_monthly_revenue = _chart("chart_monthly_revenue")
chart_daily_trips = _chart("chart_daily_trips")
chart_payment_methods_over_time = _chart("chart_payment_methods_over_time")
chart_fare_bucket_counts = _chart("chart_fare_bucket_counts")
chart_tip_pct_by_bucket = _chart("chart_tip_pct_by_bucket")
chart_avg_fare_by_hour = _chart("chart_avg_fare_by_hour")
chart_avg_fare_over_time = _chart("chart_avg_fare_over_time")
chart_top_pickup_zones = _chart("chart_top_pickup_zones")
chart_top_dropoff_zones = _chart("chart_top_dropoff_zones")
chart_busiest_routes = _chart("chart_busiest_routes")
chart_revenue_by_pickup_zone = _chart("chart_revenue_by_pickup_zone")
chart_trips_by_passengers = _chart("chart_trips_by_passengers")
chart_fare_vs_distance = _chart("chart_fare_vs_distance")
chart_hour_weekday_heatmap = _chart("chart_hour_weekday_heatmap")
chart_passenger_table = _chart("chart_passenger_table")


# Analytics -------------------------------------------------------------------------


def monthly_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Month-over-month change in trip count; the previous calendar month must have
    trips, else prev_count and growth_pct are null."""
    return analytics.monthly_growth(_trips(spark, landing_dir))


def rolling_weekly_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily revenue with the total over that day and the ``days - 1`` days before
    it. Each day's revenue is sent to the ``days`` dates it counts for, then
    summed per date: a bounded fan-out that stays distributed."""
    return analytics.rolling_weekly_revenue(_trips(spark, landing_dir))


def cumulative_revenue_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly revenue and year-to-date revenue at the end of each month."""
    return analytics.cumulative_revenue_by_year(_trips(spark, landing_dir))


def zone_monthly_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``n`` busiest pickup zones of every month, ranked 1..n without ties
    (equal counts go to the smaller id). Ranking runs on the (month, zone)
    aggregate, partitioned by month."""
    return analytics.zone_monthly_rank(_trips(spark, landing_dir))


def daily_count_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days whose trip count lies ``threshold`` or more population standard
    deviations from the mean of the ``lookback_days`` days before it."""
    return analytics.daily_count_anomalies(_trips(spark, landing_dir))


def fare_percentiles_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of ``total_amount`` per month: pX is the
    smallest value with at least X% of the month's trips at or below it."""
    return analytics.fare_percentiles_monthly(_trips(spark, landing_dir))


def approx_fare_quantiles_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly quantile estimates of ``total_amount`` from a mergeable sketch (rank
    error at most 1/accuracy of the month's trips)."""
    return analytics.approx_fare_quantiles_monthly(_trips(spark, landing_dir))


def approx_distinct_routes_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact monthly trips and a HyperLogLog++ estimate of distinct directed
    (pickup, dropoff) zone pairs; the sketches merge across tasks."""
    return analytics.approx_distinct_routes_monthly(_trips(spark, landing_dir))


def approx_zone_hour_demand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day estimated from a Bernoulli sample of
    ``fraction`` of the trips, scaled by 1/fraction."""
    return analytics.approx_zone_hour_demand(_trips(spark, landing_dir))


def top_pickup_zones_named(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ``n`` busiest pickup zones with borough and zone names (NULL for ids
    missing from the lookup)."""
    land = LandingTables(spark, landing_dir)
    return analytics.top_pickup_zones_named(land.trips(), land.zones)


def borough_flow_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff borough. Trips are first
    reduced to (pickup zone, dropoff zone) totals, so the name lookups join a
    table bounded by the zone pairs, not the trips."""
    land = LandingTables(spark, landing_dir)
    return analytics.borough_flow_matrix(land.trips(), land.zones)


def payment_mix_by_borough(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each payment method among the trips picked up in a borough."""
    land = LandingTables(spark, landing_dir)
    return analytics.payment_mix_by_borough(land.trips(), land.zones)


def airport_trips_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly trips that start or end in an airport zone (service_zone exactly
    'Airports'), with their mean charge."""
    land = LandingTables(spark, landing_dir)
    return analytics.airport_trips_monthly(land.trips(), land.zones)


def vendor_monthly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly trips, revenue and mean distance per meter vendor."""
    return analytics.vendor_monthly_summary(_trips(spark, landing_dir))


def trip_duration_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips and mean distance per band of dropoff-minus-pickup duration, exposing
    negative and multi-day durations. Durations are exact microsecond
    differences; band edges are whole seconds."""
    return analytics.trip_duration_profile(_trips(spark, landing_dir))


def implausible_speed_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pickup month: trips, trips faster than ``max_mph`` (positive duration),
    and trips with distance but no positive duration. The speed test is exact:
    distance_cents * 36e6 > max_mph * duration_us."""
    return analytics.implausible_speed_trips(_trips(spark, landing_dir))


def fare_component_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per source month: trips whose total differs from the sum of its parts (null
    parts count 0) by more than half a cent, and the summed absolute difference.
    All arithmetic is in exact cents."""
    return analytics.fare_component_mismatch(_trips(spark, landing_dir))


def tip_rate_by_zone_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pickup month and zone, the card-paid trips (payment type 1, the only
    ones whose tips are recorded), how many were tipped, the tipped share in
    percent (2 places, half to even) and the mean tip."""
    return analytics.tip_rate_by_zone_monthly(_trips(spark, landing_dir))


def airport_fee_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pickup month: trips, trips charged the airport fee, their share and
    the fee revenue."""
    return analytics.airport_fee_monthly(_trips(spark, landing_dir))


def vendor_store_and_forward_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per month and vendor: trips held in the vehicle before sending and
    their share, a meter health signal."""
    return analytics.vendor_store_and_forward_monthly(_trips(spark, landing_dir))


def congestion_fee_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pickup month: trips, trips charged the congestion surcharge, their share
    in percent and the surcharge revenue (unreported fees count 0)."""
    return analytics.congestion_fee_monthly(_trips(spark, landing_dir))


# Movements --------------------------------------------------------------------------


def peak_trips_under_way(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per date, the largest number of trips under way at the same moment, and when."""
    return movements.peak_trips_under_way(_trips(spark, landing_dir))


def shareable_trips_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per month, trips that could share a taxi and the trips that pairing would save."""
    return movements.shareable_trips_monthly(_trips(spark, landing_dir))


def empty_drives_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pickups per zone and month that needed an empty taxi from elsewhere."""
    return movements.empty_drives_monthly(_trips(spark, landing_dir))


def zone_pair_duration_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact median and 90th percentile duration of each zone pair, overall and by year."""
    return movements.zone_pair_duration_percentiles(_trips(spark, landing_dir))


def route_charge_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips charged more than three times the median of their route."""
    return movements.route_charge_outliers(_trips(spark, landing_dir))


def demand_forecast_accuracy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pickup zone, the errors of the four-week demand forecast over all past hours."""
    return movements.demand_forecast_accuracy(_trips(spark, landing_dir))


# Data quality -----------------------------------------------------------------------


def trip_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per source month: rows, and rows breaking each plausibility rule, plus
    stray-month and repeated rows. A row may count under several rules."""
    land = LandingTables(spark, landing_dir)
    return quality.trip_quality_report(land.trips(), land.zones)


def quarantine_invalid_trips(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every trip once, writing clean and quarantined trips to their
    own folders; return the quarantined rows, each with the rules it breaks."""
    land = LandingTables(spark, landing_dir)
    root = out_dir or work_path(spark, "quarantine")
    quality.write_quarantine(land.trips(), land.zones, root)
    return quality.read_checked(spark, root, quarantined=True)


def duplicate_trip_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per source month: rows, distinct rows, extra copies and the number of
    distinct rows occurring more than once (NULLs equal to NULLs)."""
    return quality.duplicate_trip_rows(_trips(spark, landing_dir))


def unknown_location_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Location ids used by trips but absent from the lookup, with pickup and
    dropoff counts (0 if none). Counting per id first bounds everything after it
    by the number of distinct ids."""
    land = LandingTables(spark, landing_dir)
    return quality.unknown_location_trips(land.trips(), land.zones)


def redelivery_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each month present in ``corrected``, compare the original file rows with
    the corrected ones as multisets of whole rows."""
    land = LandingTables(spark, landing_dir)
    return quality.redelivery_diff(land.current, land.redeliveries)


def landing_file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per listed month: the latest delivery's file name and time, distinct
    deliveries, listing rows (verbatim repeats included), whether the latest
    delivery is empty, and the trip rows found for the month."""
    land = LandingTables(spark, landing_dir)
    return quality.landing_file_audit(land.listing, land.current, land.legacy, land.redeliveries)


def load_run_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per month of the load log: attempts, last status (latest start, ties to the
    larger run id), when the latest successful run finished, and whether a run
    is stuck running."""
    return quality.load_run_status(LandingTables(spark, landing_dir).history)


# Loads ---------------------------------------------------------------------------------

# Month used by the single-month load and check jobs when none is given.
DEFAULT_MONTH = checks.DEFAULT_CHECK_MONTH


def _new_store(spark: SparkSession) -> TripStore:
    return TripStore(spark, work_path(spark, "trip-store"))


def _loaded_store(spark: SparkSession, land: LandingTables) -> TripStore:
    store = _new_store(spark)
    loads.backfill_trip_months(store, land, loads.DEFAULT_FIRST_MONTH, loads.DEFAULT_LAST_MONTH)
    return store


def load_trip_month(spark: SparkSession, landing_dir: str, month_key: int = DEFAULT_MONTH) -> DataFrame:
    """Load one month into a new store; return its stored rows."""
    land = LandingTables(spark, landing_dir)
    store = _new_store(spark)
    loads.load_trip_month(store, land, month_key)
    return store.read_trips().where(F.col("source_month") == month_key)


def backfill_trip_months(
    spark: SparkSession,
    landing_dir: str,
    first: int = loads.DEFAULT_FIRST_MONTH,
    last: int = loads.DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Load every source month from ``first`` to ``last`` in one write."""
    land = LandingTables(spark, landing_dir)
    store = _new_store(spark)
    loads.backfill_trip_months(store, land, first, last)
    return store.read_trips()


def append_trip_month(spark: SparkSession, landing_dir: str, month_key: int = DEFAULT_MONTH) -> DataFrame:
    """Append one month to a new store; return the rows the run added."""
    land = LandingTables(spark, landing_dir)
    store = _new_store(spark)
    loads.append_trip_month(store, land, month_key)
    return store.read_trips()


def drop_trip_month(spark: SparkSession, landing_dir: str, month_key: int = DEFAULT_MONTH) -> DataFrame:
    """Load everything, drop one pickup month; return the stored rows."""
    store = _loaded_store(spark, LandingTables(spark, landing_dir))
    loads.drop_trip_month(store, month_key)
    return store.read_trips()


def refresh_zones(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Truncate and reload the zone lookup; returns the stored row count."""
    store = _new_store(spark)
    loads.refresh_zones(store, LandingTables(spark, landing_dir).zones)
    return store.read_zones()


def apply_redelivered_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the original files, then the corrected re-deliveries."""
    land = LandingTables(spark, landing_dir)
    store = _loaded_store(spark, land)
    loads.apply_redelivered_months(store, land.conformed_redeliveries())
    return store.read_trips()


def dedup_stored_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rewrite the stored trips keeping each exact repeated row once."""
    store = _loaded_store(spark, LandingTables(spark, landing_dir))
    loads.dedup_stored_trips(store)
    return store.read_trips()


def storage_footprint(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total size and number of the table's data files, with a readable size."""
    store = _loaded_store(spark, LandingTables(spark, landing_dir))
    return checks.storage_footprint(spark, store.trips_path)


def scan_stored_trips(
    spark: SparkSession, landing_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Load everything, then read the stored trips picked up in ``[start, end)``
    without opening the partitions of other months."""
    return _loaded_store(spark, LandingTables(spark, landing_dir)).scan_trips(start, end)


def initialise_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create and fill a new store, repeat that (which changes nothing), and
    report every column's declaration and nulls."""
    land = LandingTables(spark, landing_dir)
    store = _new_store(spark)
    for _ in range(2):
        loads.initialise_warehouse(store, land, land.zones)
    return loads.column_report(store)


def compact_trip_store(spark: SparkSession, landing_dir: str, appends: int = 3) -> DataFrame:
    """Fill a new store in several appends, then merge the small files they leave."""
    store = _new_store(spark)
    content = LandingTables(spark, landing_dir).stored_trips()
    for part in range(appends):
        store.append_months(content.where(F.pmod(F.xxhash64("tpep_pickup_datetime", "DOLocationID"), F.lit(appends)) == part))
    return loads.compact_trip_store(store)


def refresh_trip_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store a daily summary per pickup zone, then bring it up to date with the
    corrected files; only dates that lose or gain trips are computed again."""
    land = LandingTables(spark, landing_dir)
    summary = DailySummary(spark, work_path(spark, "trip-summary"))
    summary.build(land.trips())
    summary.apply_corrections(land.trips(), conform(land.redeliveries, stored=False))
    return summary.read()


def load_new_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load every landed month not yet loaded successfully, or delivered again
    since, and report what was loaded."""
    land = LandingTables(spark, landing_dir)
    return loads.load_new_months(_new_store(spark), land, land.history)


def publish_dashboards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each report once, write the sixteen chart tables (each replacing its
    previous version) and return (dashboard, chart, row_count) read back from
    the written tables."""
    return loads.publish_dashboards(_trips(spark, landing_dir), work_path(spark, "dashboards"))


def update_dashboards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fill a new store with the months that past runs loaded and publish its
    dashboards, then do a monthly run; return what changed in each chart."""
    land = LandingTables(spark, landing_dir)
    store, dashboards = _new_store(spark), work_path(spark, "dashboards")
    store.replace_source_months(land.months_content(loads.loaded_months(land.history)))
    loads.publish_dashboards(store.scan_trips(), dashboards)
    return monthly_run.update_dashboards(store, land, dashboards, land.history)


def register_report_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load all months into a new store and register the report views over its
    trips; return each view's row count, queried through SQL on the views."""
    store = _new_store(spark)
    store.create_tables()
    land = LandingTables(spark, landing_dir)
    loads.backfill_trip_months(store, land, loads.DEFAULT_FIRST_MONTH, loads.DEFAULT_LAST_MONTH)
    names = loads.register_report_views(spark, store.read_trips(), store.scan_trips())
    return loads.report_view_summary(spark, names)


# Streaming ---------------------------------------------------------------------------


def stream_monthly_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream both trip layouts into the monthly report; return the report
    after every available file has been processed."""
    land = LandingTables(spark, landing_dir)
    work = work_path(spark, "monthly-stream")
    trips = streaming.trip_stream(spark, [land.stream_source(CURRENT), land.stream_source(LEGACY)])
    report = table_path(work, "report")
    streaming.start_monthly_report(trips, report, table_path(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(report)


def stream_hourly_counts_watermarked(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly pickup counts on the trip stream with a two-hour lateness
    allowance; returns the hours closed so far."""
    land = LandingTables(spark, landing_dir)
    work = work_path(spark, "hourly-stream")
    trips = streaming.trip_stream(spark, [land.stream_source(LEGACY), land.stream_source(CURRENT)])
    out = table_path(work, "hourly_counts")
    streaming.start_hourly_counts(trips, out, table_path(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def stream_new_trip_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load every delivery of the landing listing, in delivery order, into a
    new store; return the stored trips once the listing is consumed."""
    land = LandingTables(spark, landing_dir)
    store = _new_store(spark)
    schema = land.listing.schema
    folder, glob = land.stream_source(LISTING)
    listing = spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(folder)
    ckpt = table_path(work_path(spark, "landing-stream"), "checkpoint")
    streaming.start_landing_loader(listing, store, land, ckpt).awaitTermination()
    return store.read_trips()


# Public figures and deliveries ------------------------------------------------------------


def like_for_like_fare_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly price index of trips on the same routes; 2019 is 100."""
    return public_figures.like_for_like_fare_index(_trips(spark, landing_dir))


def open_data_release(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trip figures in the finest groups of at least ten trips."""
    land = LandingTables(spark, landing_dir)
    return public_figures.open_data_release(land.trips(), land.zones)


def monthly_file_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each column of a monthly file has moved from the file before."""
    return deliveries.monthly_file_drift(_trips(spark, landing_dir))


def report_revision_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each delivery changed the monthly figures reported before it."""
    land = LandingTables(spark, landing_dir)
    return deliveries.report_revision_history(land.listing, land.trips(), conform(land.redeliveries, stored=False))


# Models ----------------------------------------------------------------------------------


def fare_distance_regression(spark: SparkSession, landing_dir: str) -> DataFrame:
    """OLS fit fare_amount = intercept + per_mile*distance + per_minute*minutes,
    with r2 on the training rows and their count."""
    return models.fare_distance_regression(_trips(spark, landing_dir))


def tip_likelihood_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tip probability of every card-paid trip in the window."""
    land = LandingTables(spark, landing_dir)
    return models.tip_likelihood_model(land.trips(), land.zones)


def trip_duration_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predicted and actual duration of every trip since July 2023, learned from earlier ones."""
    return models.trip_duration_model(_trips(spark, landing_dir))


def zone_demand_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """k-means over the zones' weekly demand shares: PULocationID, cluster,
    trip_count and the zone's busiest weekday and hour."""
    return models.zone_demand_clusters(_trips(spark, landing_dir))


def hourly_demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seasonal forecast of trips per pickup zone for each hour of the week after
    ``origin``: the mean count at the same weekday and hour over the ``weeks``
    weeks before it (hours without trips count 0)."""
    return models.hourly_demand_forecast(_trips(spark, landing_dir))


def zone_pagerank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """PageRank of zones in the directed graph weighted by trips between them
    (self-loops kept); nodes without outgoing trips spread their rank evenly.
    Edges are the (pickup, dropoff) trip counts, so the graph is bounded by the
    zone pairs, whatever the trip volume."""
    return models.zone_pagerank(_trips(spark, landing_dir))
