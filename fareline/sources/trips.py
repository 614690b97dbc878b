"""Trip files in any layout, mapped onto the stored trip schema.

Monthly files drift: ids are ``bigint`` in the older layout, the airport
fee is spelled ``Airport_fee`` there, ``improvement_surcharge`` is missing
and an ``ehail_fee`` column exists that the current layout lacks.  A single
declared read schema fails on such files, and ``mergeSchema`` fails on the
type change, so every file is read with its own schema and then conformed:
columns are picked by name ignoring case and cast; absent columns become
NULL, or the type's zero value where the column is required.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.expressions import whole_seconds, yyyymm
from fareline.schema import TRIP_COLUMNS, TRIP_COLUMN_NAMES

TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def trip_file_name(month_key: int) -> str:
    """Name of a monthly trip file: ``yellow_tripdata_YYYY-MM.parquet``."""
    return f"yellow_tripdata_{month_key // 100:04d}-{month_key % 100:02d}.parquet"


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one trip file with its own schema (conform it afterwards)."""
    return spark.read.parquet(path)


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return F.lit("")
    return F.lit(0).cast(dtype)


def conform(
    df: DataFrame,
    *,
    source_month: int | None = None,
    stored: bool = True,
) -> DataFrame:
    """Map a trip frame of any layout onto the 19 stored columns.

    Columns are matched by name ignoring case; unknown columns are dropped.
    ``source_month`` is kept when the frame has it, or set from the
    argument; ``pickup_month`` is added as the pickup's ``yyyymm``.

    ``stored=True`` gives the rows exactly as the store holds them:
    timestamps cut to whole seconds and NULL in a required column replaced
    by its zero value.  ``stored=False`` keeps the values as delivered,
    which leaves filters on bare columns pushable to the Parquet scan; the
    analytic jobs read trips this way.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out: list[Column] = []
    for name, dtype, nullable in TRIP_COLUMNS:
        src = by_lower.get(name.lower())
        if src is None:
            value = F.lit(None).cast(dtype) if nullable else _zero(dtype)
        else:
            value = F.col(f"`{src}`").cast(dtype)
            if stored and not nullable:
                value = F.coalesce(value, _zero(dtype))
        if stored and name in TIMESTAMP_COLUMNS:
            value = whole_seconds(value)
        out.append(value.alias(name))
    if source_month is not None:
        out.append(F.lit(int(source_month)).cast("int").alias("source_month"))
    elif "source_month" in by_lower:
        out.append(F.col(f"`{by_lower['source_month']}`").cast("int").alias("source_month"))
    conformed = df.select(*out)
    if "source_month" in conformed.columns:
        conformed = conformed.withColumn("pickup_month", yyyymm("tpep_pickup_datetime"))
    return conformed


def union_trips(frames: list[DataFrame], *, stored: bool = True) -> DataFrame:
    """Conform every frame on its own, then union them by name."""
    conformed = [conform(f, stored=stored) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), conformed)


__all__ = ["trip_file_name", "read_trip_file", "conform", "union_trips", "TRIP_COLUMN_NAMES"]
