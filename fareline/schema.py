"""Declared schemas of the stored tables.

Every read states its structure; nothing is inferred.  The trip table has
19 flat columns and no key; the store adds two ``yyyymm`` partition
columns, ``source_month`` (the file a row came from) and ``pickup_month``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns in stored order: (name, type, nullable).
TRIP_COLUMNS: list[tuple[str, T.DataType, bool]] = [
    ("VendorID", T.IntegerType(), False),
    ("tpep_pickup_datetime", T.TimestampNTZType(), False),
    ("tpep_dropoff_datetime", T.TimestampNTZType(), False),
    ("passenger_count", T.DoubleType(), True),
    ("trip_distance", T.DoubleType(), False),
    ("RatecodeID", T.DoubleType(), True),
    ("store_and_fwd_flag", T.StringType(), True),
    ("PULocationID", T.IntegerType(), False),
    ("DOLocationID", T.IntegerType(), False),
    ("payment_type", T.DoubleType(), True),
    ("fare_amount", T.DoubleType(), False),
    ("extra", T.DoubleType(), False),
    ("mta_tax", T.DoubleType(), False),
    ("tip_amount", T.DoubleType(), False),
    ("tolls_amount", T.DoubleType(), False),
    ("improvement_surcharge", T.DoubleType(), False),
    ("total_amount", T.DoubleType(), False),
    ("congestion_surcharge", T.DoubleType(), True),
    ("airport_fee", T.DoubleType(), True),
]

TRIP_COLUMN_NAMES: list[str] = [name for name, _, _ in TRIP_COLUMNS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, nl) for n, t, nl in TRIP_COLUMNS])

PARTITION_COLUMNS: list[str] = ["source_month", "pickup_month"]

STORED_TRIP_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField(c, T.IntegerType(), False) for c in PARTITION_COLUMNS]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), False),
        T.StructField("Borough", T.StringType(), False),
        T.StructField("Zone", T.StringType(), False),
        T.StructField("service_zone", T.StringType(), False),
    ]
)

# Columns of the stored tables as they were declared.
DECLARATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)

# One row per load attempt written by the load jobs.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("source_month", T.IntegerType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
    ]
)
