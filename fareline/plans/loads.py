"""Load jobs: monthly loads, backfills, re-deliveries, drops, zone refresh,
incremental loading from the landing listing, deduplication, published
dashboards and report views.

``source`` is anything with ``month_content(month, corrected=False)`` and
``range_content(first, last)`` returning conformed trip rows: the landing
tables (``LandingTables``) or a folder of monthly files (``MonthlyFiles``).
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.multiset import distinct_rows
from fareline.operators.topk import in_order
from fareline.plans.charts import CHART_SQL, DASHBOARDS
from fareline.plans.checks import month_row_count
from fareline.plans.quality import normalized_status
from fareline.plans import reports as R
from fareline.plans.reports import REPORTS
from fareline.plans.sqltext import TRIPS_CTE, WITH_WINDOW
from fareline.schema import LOAD_LOG_SCHEMA, STORED_TRIP_SCHEMA
from fareline.session import table_path, work_path
from fareline.sinks.store import FILE_BYTES, MissingMonthError, TripStore

# Months loaded by default when a range is not given.
DEFAULT_FIRST_MONTH = 201901
DEFAULT_LAST_MONTH = 202403

# Due months that one write loads.
MONTHS_AT_ONCE = 12


def load_trip_month(store: TripStore, source, month_key: int) -> int:
    """Replace source month ``month_key`` with its file's content and return
    the stored trip count for pickup month ``month_key`` (from every file).

    A missing or empty file fails before anything is deleted.
    """
    content = source.month_content(month_key)
    store.replace_source_month(content, month_key)
    return month_row_count(store.read_trips(), month_key).first()["trip_count"]


def backfill_trip_months(
    store: TripStore, source, first: int = DEFAULT_FIRST_MONTH, last: int = DEFAULT_LAST_MONTH
) -> list[int]:
    """Load every source month from ``first`` to ``last`` in one write.

    Each layout is conformed before the union; every source month in range
    is replaced whole, months outside it stay.  The result equals loading
    each month alone, in any order, and a rerun changes nothing.
    """
    months = []
    y, m = divmod(int(first), 100)
    while y * 100 + m <= int(last):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return store.replace_source_months(source.range_content(first, last), months=months)


def append_trip_month(store: TripStore, source, month_key: int) -> None:
    """Insert a month's rows without removing anything (repeats duplicate)."""
    store.append_source_month(source.month_content(month_key), month_key)


def drop_trip_month(store: TripStore, month_key: int) -> list[int]:
    """Delete every stored trip picked up in ``month_key``; dropping twice, or
    a month never loaded, is not an error."""
    return store.drop_pickup_month(month_key)


def refresh_zones(store: TripStore, zones: DataFrame) -> int:
    """Truncate and reload the zone lookup; returns the stored row count."""
    return store.replace_zones(zones)


def apply_redelivered_months(store: TripStore, corrected: DataFrame) -> list[int]:
    """Replace every source month present in the corrected deliveries with
    their content; other months, including other files' rows picked up in
    a corrected month, stay.  Running twice equals once."""
    return store.replace_source_months(corrected)


def dedup_stored_trips(store: TripStore) -> None:
    """Rewrite the stored trips keeping each exact repeated row once.

    Distinct rows are written once to a staging table in the shared
    checkpoint folder, which cuts their lineage to the files they replace,
    and then written back partition by partition.  A stop at any point
    leaves every partition either old or deduplicated, so a rerun finishes
    the job.
    """
    staging = work_path(store.spark, "dedup-staging")
    distinct_rows(store.read_trips(), R.PICKUP, "PULocationID", "DOLocationID").write.parquet(staging)
    store.rewrite_trips(store.spark.read.schema(STORED_TRIP_SCHEMA).parquet(staging))


# --------------------------------------------------------------------------
# Incremental loading from the landing listing
# --------------------------------------------------------------------------


def latest_deliveries(listing: DataFrame) -> DataFrame:
    """Per month: the latest delivery (file, time, size) and the number of
    distinct deliveries; repeated listing rows count once."""
    return listing.groupBy("source_month").agg(
        F.max(F.struct("delivered_at", "file_name", "size_bytes")).alias("latest"),
        F.countDistinct("delivered_at").alias("deliveries"),
    ).select(
        F.col("source_month").cast("int").alias("source_month"),
        F.col("latest.file_name").alias("file_name"),
        F.col("latest.delivered_at").alias("delivered_at"),
        F.col("latest.size_bytes").alias("size_bytes"),
        "deliveries",
    )


def loaded_months(runs: DataFrame) -> DataFrame:
    """The months that a run has loaded successfully."""
    return runs.where(normalized_status() == "success").select("source_month").distinct()


def due_months(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Months whose latest delivery is non-empty and has no successful run
    started after it.  ``runs`` has source_month, status and started_at."""
    latest = latest_deliveries(listing)
    ok = runs.where(normalized_status() == "success").select(
        F.col("source_month").cast("int").alias("ok_month"), F.col("started_at").alias("ok_started")
    )
    done = latest.join(
        ok, (latest["source_month"] == ok["ok_month"]) & (ok["ok_started"] > latest["delivered_at"]), "left_semi"
    )
    return latest.where(F.col("size_bytes") > 0).join(done.select("source_month"), "source_month", "left_anti")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def load_new_months(
    store: TripStore, tables, history: DataFrame | None = None, listing: DataFrame | None = None
) -> DataFrame:
    """Load every landed month not yet loaded successfully, or delivered
    again since, and report what was loaded.

    ``tables`` supplies month contents (``LandingTables`` takes months
    delivered more than once from its re-deliveries; ``MonthlyFiles`` reads
    the file now at the month's path).  ``listing`` (default: the landing
    tables' listing) decides what is due.
    Past runs are ``history`` plus this store's own load log.  A year of due
    months at a time is logged as running, replaced in one write and logged with
    its outcome, so a rerun after a stop loads only the months of the write that
    was stopped and those after it.  ``attempt`` counts a month's earlier runs.
    A write that fails is logged as failed before its error is raised.  Empty
    deliveries are skipped and logged as such.
    """
    spark = store.spark
    own = store.read_log().select("run_id", "source_month", "status", "started_at")
    runs = own
    if history is not None:
        runs = history.select(F.col("run_id").cast("long"), "source_month", "status", "started_at").unionByName(own)
    listing = tables.listing if listing is None else listing
    skipped = (
        latest_deliveries(listing)
        .where(F.col("size_bytes") <= 0)
        .join(runs.where(normalized_status() == "skipped").select("source_month"), "source_month", "left_anti")
    )
    attempts = runs.groupBy(F.col("source_month").cast("int").alias("source_month")).agg(F.countDistinct("run_id").cast("int").alias("earlier"))
    wanted = ["source_month", "file_name", "delivered_at", "deliveries", "earlier"]
    # One row per month.
    plan, empty = (
        months.join(attempts, "source_month", "left").select(*wanted).orderBy("source_month").collect()
        for months in (due_months(listing, runs), skipped)
    )
    next_id = itertools.count(time.time_ns() // 1000)

    def log(entries: list[tuple]) -> None:
        if entries:
            store.append_log(spark.createDataFrame(entries, LOAD_LOG_SCHEMA))

    def entry(run_id: int, month, status: str, started: dt.datetime, finished: dt.datetime | None, rows: int | None = None) -> tuple:
        attempt = (month["earlier"] or 0) + 1
        return (run_id, month["source_month"], attempt, status, started, finished, month["file_name"], month["delivered_at"], rows)

    now = _now()
    log([entry(next(next_id), month, "skipped", now, now, 0) for month in empty])
    finished_runs = []
    for first in range(0, len(plan), MONTHS_AT_ONCE):
        group = [(next(next_id), month) for month in plan[first : first + MONTHS_AT_ONCE]]
        started = _now()
        log([entry(run_id, month, "running", started, None) for run_id, month in group])
        months = spark.createDataFrame(
            [(month["source_month"], month["deliveries"]) for _, month in group], "source_month int, deliveries long"
        )
        content = tables.months_content(months.where(F.col("deliveries") <= 1)).unionByName(
            tables.months_content(months.where(F.col("deliveries") > 1), corrected=True)
        )
        try:
            loaded = set(store.replace_source_months(content))
        except Exception:
            log([entry(run_id, month, "failed", started, _now()) for run_id, month in group])
            raise
        stored = store.read_trips().where(F.col("source_month").isin(sorted(loaded)))
        counts = dict(stored.groupBy("source_month").count().collect()) if loaded else {}
        outcome = [
            entry(run_id, month, "success" if month["source_month"] in loaded else "failed", started, _now(), counts.get(month["source_month"], 0))
            for run_id, month in group
        ]
        log(outcome)
        finished_runs += [(e[1], e[6], e[7], e[8]) for e in outcome]
    return spark.createDataFrame(finished_runs, "source_month int, file_name string, delivered_at timestamp_ntz, rows_loaded long")


def initialise_warehouse(store: TripStore, source, zones: DataFrame, first: int = DEFAULT_FIRST_MONTH, last: int = DEFAULT_LAST_MONTH) -> list[int]:
    """Create the missing tables, then load the zones and every month from ``first``
    to ``last`` that has no logged success; returns the months loaded.

    Months are logged once they are stored whole, so a rerun after a stop loads
    the others again, and a rerun after success changes nothing.
    """
    store.create_tables()
    if store.read_zones().isEmpty():
        store.replace_zones(zones)
    done = loaded_months(store.read_log())
    content = source.range_content(first, last)
    # One row per month.
    months = [r[0] for r in content.select("source_month").distinct().join(done, "source_month", "left_anti").collect()]
    if not months:
        return []
    started = _now()
    loaded = store.replace_source_months(content.where(F.col("source_month").isin(months)), months=months)
    run = time.time_ns() // 1000
    entries = [(run + i, month, 1, "success", started, _now(), None, None, None) for i, month in enumerate(loaded)]
    store.append_log(store.spark.createDataFrame(entries, LOAD_LOG_SCHEMA))
    return loaded


def column_report(store: TripStore) -> DataFrame:
    """Every stored column as declared, with its table's rows and the column's nulls."""
    found = None
    for name, table in (("trips", store.read_trips()), ("taxi_zones", store.read_zones())):
        nulls = F.map_from_arrays(
            F.array(*map(F.lit, table.columns)), F.array(*[F.count(F.when(F.col(c).isNull(), 1)) for c in table.columns])
        )
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("nulls"))
        counts = counts.select(F.lit(name).alias("table_name"), "row_count", F.explode("nulls").alias("column_name", "null_count"))
        found = counts if found is None else found.union(counts)
    report = store.declared_columns().join(found, ["table_name", "column_name"])
    return report.select("table_name", "column_name", "position", "column_type", "nullable", "row_count", "null_count").transform(
        in_order("table_name", "position")
    )


def compact_trip_store(store: TripStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of the store; per partition its trips, and its files before and after."""
    spark = store.spark
    layout = spark.createDataFrame(store.partition_files().collect(), "source_month int, pickup_month int, files long, bytes long")
    store.compact(file_bytes)
    months = ["source_month", "pickup_month"]
    rows = store.read_trips().groupBy(*months).agg(F.count(F.lit(1)).alias("row_count"))
    before, after = layout.select(*months, F.col("files").alias("files_before")), store.partition_files().select(*months, F.col("files").alias("files_after"))
    return rows.join(before, months).join(after, months).transform(in_order(*months))


# --------------------------------------------------------------------------
# Dashboards and report views
# --------------------------------------------------------------------------


def publish_dashboards(trips: DataFrame, out_root: str, parallelism: int = 8) -> DataFrame:
    """Compute each report once, write the sixteen chart tables (each
    replacing its previous version) and return (dashboard, chart,
    row_count) read back from the written tables.

    Reports are persisted while their charts are written: they are small
    aggregates; the trip table itself is never cached.  Reports, and then
    charts, are submitted as concurrent Spark jobs from a small thread pool,
    so the cluster works on several small jobs at once instead of one.
    """
    spark = trips.sparkSession
    needed = sorted({spec.report for spec in DASHBOARDS})
    computed = {name: REPORTS[name](trips).persist() for name in needed}

    def write_chart(spec) -> str:
        path = table_path(out_root, spec.dashboard, spec.chart)
        spec.build(computed[spec.report]).write.mode("overwrite").parquet(path)
        return path

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda df: df.count(), computed.values()))
            paths = list(pool.map(write_chart, DASHBOARDS))
    finally:
        for df in computed.values():
            df.unpersist()
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.dashboard).alias("dashboard"), F.lit(spec.chart).alias("chart"), "row_count"
        )
        for spec, path in zip(DASHBOARDS, paths)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register_report_views(spark: SparkSession, trips: DataFrame, reported: DataFrame | None = None) -> list[str]:
    """Expose ``trips`` and the ten reports as temporary views for ad-hoc
    SQL; views are replaced each time, so they follow the latest load.

    The reports read ``reported`` where it is given: the trips of the report
    window, as ``TripStore.scan_trips`` finds them without opening the
    partitions of other months."""
    trips.createOrReplaceTempView("trips")
    for name, report in REPORTS.items():
        report(trips if reported is None else reported).createOrReplaceTempView(name)
    return ["trips", *REPORTS]


def query_reports(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run parameterised SQL over the registered views, e.g.
    ``query_reports(spark, "SELECT * FROM monthly_trips WHERE month >= :m", m=date(2023, 1, 1))``."""
    return spark.sql(sql, args=args or None)


def report_view_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of every registered view, through SQL on the views."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


# --------------------------------------------------------------------------
# DuckDB SQL for the stored table each load job leaves behind, for the tests
# --------------------------------------------------------------------------

# Month the single-month load jobs use by default.
DEFAULT_LOAD_MONTH = 202301


def _stored_rows(source: str) -> str:
    """Conformed store rows of a trip relation in the current column layout."""
    return f"""SELECT coalesce(VendorID, 0) AS VendorID,
       date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
       date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       passenger_count, coalesce(trip_distance, 0.0) AS trip_distance, RatecodeID, store_and_fwd_flag,
       coalesce(PULocationID, 0) AS PULocationID, coalesce(DOLocationID, 0) AS DOLocationID, payment_type,
       coalesce(fare_amount, 0.0) AS fare_amount, coalesce(extra, 0.0) AS extra,
       coalesce(mta_tax, 0.0) AS mta_tax, coalesce(tip_amount, 0.0) AS tip_amount,
       coalesce(tolls_amount, 0.0) AS tolls_amount,
       coalesce(improvement_surcharge, 0.0) AS improvement_surcharge,
       coalesce(total_amount, 0.0) AS total_amount, congestion_surcharge, airport_fee, source_month,
       CAST(year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM {source}"""


STORED_CTE = f"""WITH {TRIPS_CTE},
stored AS ({_stored_rows('trips')})"""

LOAD_TRIP_MONTH_SQL = f"{STORED_CTE}\nSELECT * FROM stored WHERE source_month = {DEFAULT_LOAD_MONTH}"

APPEND_TRIP_MONTH_SQL = LOAD_TRIP_MONTH_SQL

BACKFILL_TRIP_MONTHS_SQL = (
    f"{STORED_CTE}\nSELECT * FROM stored WHERE source_month BETWEEN {DEFAULT_FIRST_MONTH} AND {DEFAULT_LAST_MONTH}"
)

SCAN_STORED_TRIPS_SQL = f"""{STORED_CTE}
SELECT * FROM stored WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'"""

DROP_TRIP_MONTH_SQL = f"{STORED_CTE}\nSELECT * FROM stored WHERE pickup_month <> {DEFAULT_LOAD_MONTH}"

DEDUP_STORED_TRIPS_SQL = f"{STORED_CTE}\nSELECT DISTINCT * FROM stored"

APPLY_REDELIVERED_MONTHS_SQL = f"""{STORED_CTE}
SELECT * FROM stored WHERE source_month NOT IN (SELECT source_month FROM trip_redeliveries)
UNION ALL
{_stored_rows('trip_redeliveries')}"""

STREAM_NEW_TRIP_FILES_SQL = f"""{STORED_CTE},
d AS (SELECT source_month, count(DISTINCT delivered_at) AS n FROM landing_files
      WHERE source_month IN (SELECT source_month FROM landing_files WHERE size_bytes > 0) GROUP BY 1)
SELECT * FROM stored WHERE source_month IN (SELECT source_month FROM d WHERE n = 1)
UNION ALL
SELECT * FROM ({_stored_rows('trip_redeliveries')}) WHERE source_month IN (SELECT source_month FROM d WHERE n > 1)"""

REFRESH_ZONES_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

LOAD_NEW_MONTHS_SQL = """WITH
latest AS (SELECT source_month, arg_max(file_name, delivered_at) AS file_name,
                  max(delivered_at) AS delivered_at, arg_max(size_bytes, delivered_at) AS size_bytes,
                  count(DISTINCT delivered_at) AS deliveries
           FROM landing_files GROUP BY 1),
due AS (SELECT * FROM latest l WHERE size_bytes > 0 AND NOT EXISTS (
          SELECT 1 FROM load_history h WHERE h.source_month = l.source_month
            AND lower(trim(h.status)) = 'success' AND h.started_at > l.delivered_at)),
orig AS (SELECT source_month, count(*) AS n FROM (
          SELECT source_month FROM yellow_trips UNION ALL SELECT source_month FROM yellow_trips_legacy)
         GROUP BY 1),
corr AS (SELECT source_month, count(*) AS n FROM trip_redeliveries GROUP BY 1)
SELECT due.source_month, due.file_name, due.delivered_at,
       CAST(coalesce(CASE WHEN due.deliveries > 1 THEN corr.n ELSE orig.n END, 0) AS BIGINT) AS rows_loaded
FROM due LEFT JOIN orig USING (source_month) LEFT JOIN corr USING (source_month)
ORDER BY 1"""

PUBLISH_DASHBOARDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.dashboard}' AS dashboard, '{spec.chart}' AS chart, "
    f"CAST((SELECT count(*) FROM ({CHART_SQL[spec.chart]})) AS BIGINT) AS row_count"
    for spec in DASHBOARDS
)

REGISTER_REPORT_VIEWS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'trips' AS view_name, CAST((SELECT count(*) FROM (WITH {TRIPS_CTE} SELECT * FROM trips)) AS BIGINT) AS row_count"]
    + [
        f"SELECT '{name}' AS view_name, CAST((SELECT count(*) FROM ({WITH_WINDOW}\n{getattr(R, name.upper() + '_QUERY')})) AS BIGINT) AS row_count"
        for name in REPORTS
    ]
)

__all__ = [
    "load_trip_month",
    "backfill_trip_months",
    "append_trip_month",
    "drop_trip_month",
    "refresh_zones",
    "apply_redelivered_months",
    "dedup_stored_trips",
    "latest_deliveries",
    "loaded_months",
    "due_months",
    "load_new_months",
    "initialise_warehouse",
    "column_report",
    "compact_trip_store",
    "publish_dashboards",
    "register_report_views",
    "query_reports",
    "report_view_summary",
    "MissingMonthError",
]
