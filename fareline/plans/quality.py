"""Data-quality jobs: rule counts, quarantine, repeated rows, unknown zones,
re-delivery differences, the landing listing and the load log.

Rules are the plausibility filters the reports apply, named:

* ``window``     pickup outside [2019-01-01, 2024-01-01)
* ``amount``     total_amount not in (0, 500)
* ``distance``   trip_distance not in (0, 50)
* ``passengers`` passenger_count known and outside 0-9
* ``duration``   dropoff before pickup
* ``zone``       pickup or dropoff id missing from the zone lookup
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.topk import in_order
from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    plausible_amount,
    plausible_distance,
    plausible_passengers,
    yyyymm,
)
from fareline.operators.joins import broadcast_if_small
from fareline.operators.multiset import compare_multisets, row_multiplicities
from fareline.plans.sqltext import TRIPS_CTE
from fareline.schema import TRIP_COLUMN_NAMES, TRIP_SCHEMA

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

RULES = ["window", "amount", "distance", "passengers", "duration", "zone"]


def _zone_flags(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pu_known`` and ``do_known``: whether each id is in the lookup."""
    ids = broadcast_if_small(zones.select("LocationID").distinct())
    pu = ids.select(F.col("LocationID").alias("__pu"))
    do = ids.select(F.col("LocationID").alias("__do"))
    joined = df.join(pu, df["PULocationID"] == pu["__pu"], "left").join(do, df["DOLocationID"] == do["__do"], "left")
    return joined.withColumn("pu_known", F.col("__pu").isNotNull()).withColumn(
        "do_known", F.col("__do").isNotNull()
    ).drop("__pu", "__do")


def rule_breaks(start: str = DEFAULT_START, end: str = DEFAULT_END) -> dict[str, Column]:
    """Each rule's test; needs ``pu_known``/``do_known`` for the zone rule."""
    return {
        "window": ~in_window(PICKUP, start, end),
        "amount": ~plausible_amount("total_amount"),
        "distance": ~plausible_distance("trip_distance"),
        "passengers": ~plausible_passengers("passenger_count"),
        "duration": F.col(DROPOFF) < F.col(PICKUP),
        "zone": ~(F.col("pu_known") & F.col("do_known")),
    }


def trip_quality_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per source month: rows, and rows breaking each plausibility rule, plus
    stray-month and repeated rows.  A row may count under several rules.

    Trips are first reduced to distinct rows with their copy counts (one
    shuffle, combined map-side); every rule is then evaluated once per
    distinct row and weighted by its copies.
    """
    base = trips.select(*TRIP_COLUMN_NAMES, "source_month")
    distinct = _zone_flags(row_multiplicities(base, "copies"), zones)
    breaks = rule_breaks()

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("long")

    return (
        distinct.groupBy("source_month")
        .agg(
            F.sum("copies").cast("long").alias("row_count"),
            weighted(yyyymm(PICKUP) != F.col("source_month")).alias("stray_month"),
            weighted(breaks["window"]).alias("outside_window"),
            weighted(breaks["passengers"]).alias("bad_passengers"),
            weighted(breaks["amount"]).alias("bad_amount"),
            weighted(breaks["distance"]).alias("bad_distance"),
            weighted(breaks["duration"]).alias("dropoff_before_pickup"),
            weighted(breaks["zone"]).alias("unknown_zone"),
            (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        )
        .transform(in_order("source_month"))
    )


def with_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``reasons``: the names of the rules each breaks, in rule order."""
    flagged = _zone_flags(trips, zones)
    breaks = rule_breaks()
    reasons = F.array_compact(F.array(*[F.when(breaks[r], F.lit(r)) for r in RULES]))
    return flagged.withColumn("reasons", reasons).drop("pu_known", "do_known")


def split_quarantine(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean rows break no rule; quarantined rows carry
    their reasons.  Together they hold every trip exactly once."""
    marked = with_reasons(trips.select(*TRIP_COLUMN_NAMES, "source_month"), zones)
    clean = marked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = marked.where(F.size("reasons") > 0)
    return clean, quarantined


def write_quarantine(trips: DataFrame, zones: DataFrame, root: str) -> tuple[str, str]:
    """Check every trip once and write it to ``root`` partitioned by
    ``quarantined``: the ``quarantined=false`` folder is the clean table
    (its ``reasons`` are empty), ``quarantined=true`` the quarantined one.
    One scan and one write; returns (clean path, quarantined path)."""
    marked = with_reasons(trips.select(*TRIP_COLUMN_NAMES, "source_month"), zones)
    marked.withColumn("quarantined", F.size("reasons") > 0).write.mode("overwrite").partitionBy(
        "quarantined"
    ).parquet(root)
    return f"{root.rstrip('/')}/quarantined=false", f"{root.rstrip('/')}/quarantined=true"


def read_checked(spark, root: str, quarantined: bool) -> DataFrame:
    """The clean or the quarantined trips written by ``write_quarantine``;
    empty, not an error, when no trip fell on that side."""
    schema = T.StructType(
        TRIP_SCHEMA.fields
        + [
            T.StructField("source_month", T.IntegerType(), True),
            T.StructField("reasons", T.ArrayType(T.StringType()), True),
            T.StructField("quarantined", T.BooleanType(), True),
        ]
    )
    checked = spark.read.schema(schema).option("basePath", root).parquet(root)
    rows = checked.where(F.col("quarantined") == quarantined).drop("quarantined")
    return rows if quarantined else rows.drop("reasons")


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Per source month: rows, distinct rows, extra copies and the number of
    distinct rows occurring more than once (NULLs equal to NULLs)."""
    groups = row_multiplicities(trips.select(*TRIP_COLUMN_NAMES, "source_month"), "copies")
    return (
        groups.groupBy("source_month")
        .agg(
            F.sum("copies").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
        )
        .select(
            "source_month",
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
            "repeated_groups",
        )
        .transform(in_order("source_month"))
    )


def unknown_location_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by trips but absent from the lookup, with pickup and
    dropoff counts (0 if none).  Trips are read once and counted per pair of
    ids; each pair then counts for both of its ends."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    pickup = F.struct(F.col("PULocationID").alias("location_id"), F.col("n").alias("pickup_trips"), none.alias("dropoff_trips"))
    dropoff = F.struct(F.col("DOLocationID").alias("location_id"), none.alias("pickup_trips"), F.col("n").alias("dropoff_trips"))
    used = (
        pairs.select(F.inline(F.array(pickup, dropoff)))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("pickup_trips").alias("pickup_trips"), F.sum("dropoff_trips").alias("dropoff_trips"))
    )
    known = broadcast_if_small(zones.select(F.col("LocationID").alias("location_id")))
    return (
        used.join(known, "location_id", "left_anti")
        .select("location_id", "pickup_trips", "dropoff_trips")
        .transform(in_order("location_id"))
    )


def redelivery_diff(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """For each month present in ``corrected``, compare the original file
    rows with the corrected ones as multisets of whole rows."""
    months = broadcast_if_small(corrected.select("source_month").distinct())
    orig = original.join(months, "source_month", "left_semi").select(*corrected.columns)
    diff = compare_multisets(orig, corrected, ["source_month"])
    return diff.select(
        "source_month",
        F.col("left_rows").alias("original_rows"),
        F.col("right_rows").alias("corrected_rows"),
        "removed_rows",
        "added_rows",
        "kept_rows",
    ).transform(in_order("source_month"))


def trip_rows_per_month(*tables: DataFrame) -> DataFrame:
    """Trip rows per ``source_month`` summed over several tables."""
    parts = [t.groupBy("source_month").agg(F.count(F.lit(1)).alias("n")) for t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source_month").agg(F.sum("n").alias("trip_rows"))


def landing_file_audit(listing: DataFrame, *trip_tables: DataFrame) -> DataFrame:
    """Per listed month: the latest delivery's file name and time, distinct
    deliveries, listing rows (verbatim repeats included), whether the
    latest delivery is empty, and the trip rows found for the month."""
    latest = F.struct("delivered_at", "file_name", "size_bytes")
    per_month = listing.groupBy("source_month").agg(
        F.max(latest).alias("latest"),
        F.countDistinct("delivered_at").alias("deliveries"),
        F.count(F.lit(1)).alias("listing_rows"),
    )
    rows = trip_rows_per_month(*trip_tables)
    return (
        per_month.join(rows, "source_month", "left")
        .select(
            "source_month",
            F.col("latest.file_name").alias("file_name"),
            "deliveries",
            "listing_rows",
            F.col("latest.delivered_at").alias("latest_delivered_at"),
            (F.col("latest.size_bytes") == 0).alias("empty"),
            F.coalesce("trip_rows", F.lit(0).cast("long")).alias("trip_rows"),
        )
        .transform(in_order("source_month"))
    )


def normalized_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def load_run_status(history: DataFrame) -> DataFrame:
    """Per month of the load log: attempts, last status (latest start, ties
    to the larger run id), when the latest successful run finished, and
    whether a run is stuck running."""
    status = normalized_status()
    success = status == "success"
    return (
        history.groupBy("source_month")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("started_at", "run_id", status.alias("s"))).alias("last"),
            F.max(F.when(success, F.struct("started_at", "run_id", "finished_at"))).alias("ok"),
            F.max((status == "running") & F.col("finished_at").isNull()).alias("stale_running"),
        )
        .select(
            "source_month",
            "attempts",
            F.col("last.s").alias("last_status"),
            F.col("ok.finished_at").alias("last_success_at"),
            F.coalesce("stale_running", F.lit(False)).alias("stale_running"),
        )
        .transform(in_order("source_month"))
    )


# --------------------------------------------------------------------------
# The same results as DuckDB SQL, for the tests
# --------------------------------------------------------------------------

_ALL_TRIP_COLUMNS = ", ".join(TRIP_COLUMN_NAMES + ["source_month"])

TRIP_QUALITY_REPORT_SQL = f"""WITH {TRIPS_CTE},
z AS (SELECT DISTINCT LocationID FROM taxi_zones),
f AS (SELECT t.*,
        (PULocationID NOT IN (SELECT LocationID FROM z)) OR (DOLocationID NOT IN (SELECT LocationID FROM z)) AS bad_zone
      FROM trips t),
d AS (SELECT source_month, count(*) AS k FROM (SELECT DISTINCT {_ALL_TRIP_COLUMNS} FROM trips) GROUP BY 1)
SELECT f.source_month, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) <> f.source_month) AS BIGINT) AS stray_month,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2019-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-01-01') AS BIGINT) AS outside_window,
  CAST(count(*) FILTER (WHERE passenger_count IS NOT NULL AND (passenger_count < 0 OR passenger_count > 9)) AS BIGINT) AS bad_passengers,
  CAST(count(*) FILTER (WHERE total_amount <= 0 OR total_amount >= 500) AS BIGINT) AS bad_amount,
  CAST(count(*) FILTER (WHERE trip_distance <= 0 OR trip_distance >= 50) AS BIGINT) AS bad_distance,
  CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
  CAST(count(*) FILTER (WHERE bad_zone) AS BIGINT) AS unknown_zone,
  CAST(count(*) - max(d.k) AS BIGINT) AS repeated_rows
FROM f JOIN d ON d.source_month = f.source_month
GROUP BY 1 ORDER BY 1"""

QUARANTINE_INVALID_TRIPS_SQL = f"""WITH {TRIPS_CTE},
z AS (SELECT DISTINCT LocationID FROM taxi_zones),
r AS (SELECT {_ALL_TRIP_COLUMNS}, list_filter([
        CASE WHEN tpep_pickup_datetime < TIMESTAMP '2019-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-01-01' THEN 'window' END,
        CASE WHEN NOT (total_amount > 0 AND total_amount < 500) THEN 'amount' END,
        CASE WHEN NOT (trip_distance > 0 AND trip_distance < 50) THEN 'distance' END,
        CASE WHEN passenger_count IS NOT NULL AND (passenger_count < 0 OR passenger_count > 9) THEN 'passengers' END,
        CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'duration' END,
        CASE WHEN PULocationID NOT IN (SELECT LocationID FROM z) OR DOLocationID NOT IN (SELECT LocationID FROM z) THEN 'zone' END
      ], lambda x: x IS NOT NULL) AS reasons
      FROM trips)
SELECT * FROM r WHERE len(reasons) > 0"""

DUPLICATE_TRIP_ROWS_SQL = f"""WITH {TRIPS_CTE},
g AS (SELECT {_ALL_TRIP_COLUMNS}, count(*) AS copies FROM trips GROUP BY ALL)
SELECT source_month, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_groups
FROM g GROUP BY 1 ORDER BY 1"""

UNKNOWN_LOCATION_TRIPS_SQL = f"""WITH {TRIPS_CTE},
ids AS (SELECT PULocationID AS id FROM trips UNION SELECT DOLocationID FROM trips)
SELECT id AS location_id,
       CAST((SELECT count(*) FROM trips WHERE PULocationID = id) AS BIGINT) AS pickup_trips,
       CAST((SELECT count(*) FROM trips WHERE DOLocationID = id) AS BIGINT) AS dropoff_trips
FROM ids WHERE id NOT IN (SELECT LocationID FROM taxi_zones) ORDER BY 1"""

REDELIVERY_DIFF_SQL = """WITH
o AS (SELECT *, count(*) AS k FROM yellow_trips
      WHERE source_month IN (SELECT source_month FROM trip_redeliveries) GROUP BY ALL),
c AS (SELECT *, count(*) AS k FROM trip_redeliveries GROUP BY ALL),
j AS (SELECT coalesce(o.source_month, c.source_month) AS source_month,
             coalesce(o.k, 0) AS ok, coalesce(c.k, 0) AS ck
      FROM o FULL OUTER JOIN c ON
        o.VendorID IS NOT DISTINCT FROM c.VendorID
        AND o.tpep_pickup_datetime IS NOT DISTINCT FROM c.tpep_pickup_datetime
        AND o.tpep_dropoff_datetime IS NOT DISTINCT FROM c.tpep_dropoff_datetime
        AND o.passenger_count IS NOT DISTINCT FROM c.passenger_count
        AND o.trip_distance IS NOT DISTINCT FROM c.trip_distance
        AND o.RatecodeID IS NOT DISTINCT FROM c.RatecodeID
        AND o.store_and_fwd_flag IS NOT DISTINCT FROM c.store_and_fwd_flag
        AND o.PULocationID IS NOT DISTINCT FROM c.PULocationID
        AND o.DOLocationID IS NOT DISTINCT FROM c.DOLocationID
        AND o.payment_type IS NOT DISTINCT FROM c.payment_type
        AND o.fare_amount IS NOT DISTINCT FROM c.fare_amount
        AND o.extra IS NOT DISTINCT FROM c.extra
        AND o.mta_tax IS NOT DISTINCT FROM c.mta_tax
        AND o.tip_amount IS NOT DISTINCT FROM c.tip_amount
        AND o.tolls_amount IS NOT DISTINCT FROM c.tolls_amount
        AND o.improvement_surcharge IS NOT DISTINCT FROM c.improvement_surcharge
        AND o.total_amount IS NOT DISTINCT FROM c.total_amount
        AND o.congestion_surcharge IS NOT DISTINCT FROM c.congestion_surcharge
        AND o.airport_fee IS NOT DISTINCT FROM c.airport_fee
        AND o.source_month IS NOT DISTINCT FROM c.source_month)
SELECT source_month, CAST(sum(ok) AS BIGINT) AS original_rows, CAST(sum(ck) AS BIGINT) AS corrected_rows,
       CAST(sum(greatest(ok - ck, 0)) AS BIGINT) AS removed_rows,
       CAST(sum(greatest(ck - ok, 0)) AS BIGINT) AS added_rows,
       CAST(sum(least(ok, ck)) AS BIGINT) AS kept_rows
FROM j GROUP BY 1 ORDER BY 1"""

LANDING_FILE_AUDIT_SQL = """WITH
m AS (SELECT source_month, arg_max(file_name, delivered_at) AS file_name,
             count(DISTINCT delivered_at) AS deliveries, count(*) AS listing_rows,
             max(delivered_at) AS latest_delivered_at, arg_max(size_bytes, delivered_at) = 0 AS empty
      FROM landing_files GROUP BY 1),
t AS (SELECT source_month, count(*) AS n FROM (
        SELECT source_month FROM yellow_trips UNION ALL SELECT source_month FROM yellow_trips_legacy
        UNION ALL SELECT source_month FROM trip_redeliveries) GROUP BY 1)
SELECT m.source_month, m.file_name, CAST(m.deliveries AS BIGINT) AS deliveries,
       CAST(m.listing_rows AS BIGINT) AS listing_rows, m.latest_delivered_at, m.empty,
       CAST(coalesce(t.n, 0) AS BIGINT) AS trip_rows
FROM m LEFT JOIN t USING (source_month) ORDER BY 1"""

LOAD_RUN_STATUS_SQL = """SELECT source_month, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(lower(trim(status)), (started_at, run_id)) AS last_status,
       arg_max(finished_at, (started_at, run_id)) FILTER (WHERE lower(trim(status)) = 'success') AS last_success_at,
       coalesce(bool_or(lower(trim(status)) = 'running' AND finished_at IS NULL), false) AS stale_running
FROM load_history GROUP BY 1 ORDER BY 1"""
