"""Load checks: row counts, time range, partition spread and storage size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.topk import in_order
from fareline.functions.expressions import readable_size, ts_literal, whole_seconds, yyyymm
from fareline.plans.sqltext import TRIPS_CTE

PICKUP = "tpep_pickup_datetime"


def month_bounds(month_key: int) -> tuple[str, str]:
    """First instants of month ``yyyymm`` and of the month after it."""
    y, m = divmod(int(month_key), 100)
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"


def month_row_count(trips: DataFrame, month_key: int) -> DataFrame:
    """Trips picked up in calendar month ``month_key``, from any file.

    The month becomes a pickup range on the bare column, so the scan skips
    row groups (and, on the store, partitions) outside it.
    """
    start, end = month_bounds(month_key)
    picked = trips.where((F.col(PICKUP) >= ts_literal(start)) & (F.col(PICKUP) < ts_literal(end)))
    if "pickup_month" in trips.columns:
        picked = picked.where(F.col("pickup_month") == int(month_key))
    return picked.agg(F.count(F.lit(1)).alias("trip_count")).select(
        F.lit(int(month_key)).cast("int").alias("pickup_month"), "trip_count"
    )


def table_profile(trips: DataFrame) -> DataFrame:
    """Total trips and earliest and latest pickup, cut to whole seconds; no
    date window, so absurd dates count too.  Empty input gives 0 and NULLs."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min(PICKUP).alias("earliest_trip"),
        F.max(PICKUP).alias("latest_trip"),
    ).select(
        "total_rows",
        whole_seconds("earliest_trip").alias("earliest_trip"),
        whole_seconds("latest_trip").alias("latest_trip"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def partition_row_counts(trips: DataFrame) -> DataFrame:
    """Rows per (source_month, pickup_month) pair; sums to the trip count."""
    keyed = trips if "pickup_month" in trips.columns else trips.withColumn("pickup_month", yyyymm(PICKUP))
    return (
        keyed.groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .transform(in_order("source_month", "pickup_month"))
    )


def file_row_counts(store_trips: DataFrame) -> DataFrame:
    """Rows per stored data file, from the file-source metadata column of a
    frame read straight from Parquet (no data column is decoded)."""
    return (
        store_trips.select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .transform(in_order("file_path"))
    )


def storage_footprint(spark: SparkSession, table_root: str) -> DataFrame:
    """Total size and number of the table's Parquet data files, with a
    readable size.

    The files are listed by Spark's file index (in parallel for many
    folders) and summed by a Spark aggregate; only their path and length
    are read, never their content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(table_root)
        .select("path", "length")
    )
    return files.agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count(F.lit(1)).alias("file_count"),
    ).select("total_bytes", "file_count", readable_size("total_bytes").alias("readable_size"))


# --------------------------------------------------------------------------
# The same results as DuckDB SQL, for the tests
# --------------------------------------------------------------------------

# Default month checked by the month count job.
DEFAULT_CHECK_MONTH = 202301

MONTH_ROW_COUNT_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST({DEFAULT_CHECK_MONTH} AS INTEGER) AS pickup_month, CAST(count(*) AS BIGINT) AS trip_count
FROM trips
WHERE year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) = {DEFAULT_CHECK_MONTH}"""

TABLE_PROFILE_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       date_trunc('second', min(tpep_pickup_datetime)) AS earliest_trip,
       date_trunc('second', max(tpep_pickup_datetime)) AS latest_trip
FROM trips"""

TRIP_ROW_COUNT_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS row_count FROM trips"""

ZONE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM taxi_zones"

PARTITION_ROW_COUNTS_SQL = f"""WITH {TRIPS_CTE}
SELECT source_month,
       CAST(year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM trips GROUP BY 1, 2 ORDER BY 1, 2"""
