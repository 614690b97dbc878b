"""The landing area as the load jobs receive it, held as Parquet tables.

A landing folder holds one table per kind of delivery:

* ``yellow_trips``        trip rows of current-layout monthly files
* ``yellow_trips_legacy`` trip rows of older-layout monthly files
* ``trip_redeliveries``   complete corrected content of re-delivered months
* ``taxi_zones``          the zone lookup as read from its CSV
* ``landing_files``       the listing of delivered files
* ``load_history``        the log of past load runs

Each trip table carries ``source_month``, the month of the file a row
arrived in, so the content of one monthly file is the rows of one
``source_month``.  ``LandingTables`` exposes these tables and the month
contents the load jobs consume.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schema import STORED_TRIP_SCHEMA
from fareline.session import table_path
from fareline.sources.trips import conform, read_trip_file, trip_file_name, union_trips

CURRENT = "yellow_trips"
LEGACY = "yellow_trips_legacy"
REDELIVERIES = "trip_redeliveries"
ZONES = "taxi_zones"
LISTING = "landing_files"
HISTORY = "load_history"


def _layout(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_D, _I, _L, _S, _TS = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType(), T.TimestampNTZType()

# Column layouts of the landing tables as delivered.  Reads declare them, so
# no file footer is opened to infer a schema; a column missing from a file
# reads as NULL and is then handled by ``conform``.
CURRENT_LAYOUT = _layout(
    [
        ("VendorID", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _D), ("trip_distance", _D), ("RatecodeID", _D), ("store_and_fwd_flag", _S),
        ("PULocationID", _I), ("DOLocationID", _I), ("payment_type", _D), ("fare_amount", _D),
        ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
        ("improvement_surcharge", _D), ("total_amount", _D), ("congestion_surcharge", _D),
        ("airport_fee", _D), ("source_month", _I),
    ]
)
LEGACY_LAYOUT = _layout(
    [
        ("VendorID", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
        ("PULocationID", _L), ("DOLocationID", _L), ("passenger_count", _L), ("trip_distance", _D),
        ("RatecodeID", _L), ("store_and_fwd_flag", _S), ("payment_type", _L), ("fare_amount", _D),
        ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D), ("total_amount", _D),
        ("congestion_surcharge", _D), ("Airport_fee", _D), ("ehail_fee", _D), ("source_month", _I),
    ]
)
ZONES_LAYOUT = _layout([("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S)])
LISTING_LAYOUT = _layout(
    [
        ("file_name", _S), ("source_month", _I), ("layout", _S), ("size_bytes", _L),
        ("delivered_at", _TS), ("checksum", _S), ("url", _S),
    ]
)
HISTORY_LAYOUT = _layout(
    [
        ("run_id", _L), ("source_month", _I), ("attempt", _I), ("status", _S),
        ("started_at", _TS), ("finished_at", _TS),
    ]
)

LAYOUTS = {
    CURRENT: CURRENT_LAYOUT,
    LEGACY: LEGACY_LAYOUT,
    REDELIVERIES: CURRENT_LAYOUT,
    ZONES: ZONES_LAYOUT,
    LISTING: LISTING_LAYOUT,
    HISTORY: HISTORY_LAYOUT,
}


class LandingTables:
    """Typed access to a landing folder of ``<table>.parquet`` files."""

    def __init__(self, spark: SparkSession, root: str, infer_layouts: bool = False):
        """``infer_layouts=True`` reads each table's layout from its file
        footers instead of the declared layouts (for a feed whose column
        types differ); ``conform`` then maps whatever it finds."""
        self.spark = spark
        self.root = root
        self.infer_layouts = infer_layouts

    def path(self, table: str) -> str:
        return table_path(self.root, f"{table}.parquet")

    def stream_source(self, table: str) -> tuple[str, str]:
        """(folder, file-name glob) under which a streaming file source finds
        the table's files, whether the table is one file or a folder."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            return self.path(table), "*.parquet"
        return self.root, f"{table}.parquet"

    def table(self, table: str) -> DataFrame:
        layout = None if self.infer_layouts else LAYOUTS.get(table)
        reader = self.spark.read if layout is None else self.spark.read.schema(layout)
        return reader.parquet(self.path(table))

    # Raw tables -----------------------------------------------------------

    @property
    def current(self) -> DataFrame:
        return self.table(CURRENT)

    @property
    def legacy(self) -> DataFrame:
        return self.table(LEGACY)

    @property
    def redeliveries(self) -> DataFrame:
        return self.table(REDELIVERIES)

    @property
    def zones(self) -> DataFrame:
        return self.table(ZONES)

    @property
    def listing(self) -> DataFrame:
        return self.table(LISTING)

    @property
    def history(self) -> DataFrame:
        return self.table(HISTORY)

    # Derived views ----------------------------------------------------------

    def trips(self) -> DataFrame:
        """Every delivered trip row of both layouts, matched by name, values
        as delivered (the frame the analytic jobs read)."""
        return union_trips([self.current, self.legacy], stored=False)

    def stored_trips(self) -> DataFrame:
        """Every trip row of both layouts conformed as the store holds it."""
        return union_trips([self.current, self.legacy], stored=True)

    def month_content(self, month_key: int, corrected: bool = False) -> DataFrame:
        """Conformed content of one monthly file: the corrected re-delivery,
        or the original rows of either layout."""
        if corrected:
            raw = [self.redeliveries.where(F.col("source_month") == month_key)]
        else:
            raw = [
                self.current.where(F.col("source_month") == month_key),
                self.legacy.where(F.col("source_month") == month_key),
            ]
        return union_trips(raw, stored=True)

    def months_content(self, months: DataFrame, corrected: bool = False) -> DataFrame:
        """Conformed content of several monthly files at once; ``months`` is a
        frame with a ``source_month`` column (semi-joined, never collected)."""
        # One row per month, so the join never shuffles the trip rows.
        keys = F.broadcast(months.select(F.col("source_month").cast("int")).distinct())
        if corrected:
            raw = [self.redeliveries.join(keys, "source_month", "left_semi")]
        else:
            raw = [
                self.current.join(keys, "source_month", "left_semi"),
                self.legacy.join(keys, "source_month", "left_semi"),
            ]
        return union_trips(raw, stored=True)

    def range_content(self, first: int, last: int) -> DataFrame:
        """Conformed content of every monthly file from ``first`` to ``last``
        (``yyyymm``, inclusive), both layouts."""
        in_range = (F.col("source_month") >= int(first)) & (F.col("source_month") <= int(last))
        return union_trips([self.current.where(in_range), self.legacy.where(in_range)], stored=True)

    def conformed_redeliveries(self) -> DataFrame:
        """Conformed content of every corrected re-delivery."""
        return conform(self.redeliveries, stored=True)


class MonthlyFiles:
    """A landing directory of monthly files ``yellow_tripdata_YYYY-MM.parquet``
    in either layout.  A corrected re-delivery replaces the month's file in
    place, so a month's content is always the file now at its path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def file_path(self, month_key: int) -> str:
        return table_path(self.root, trip_file_name(month_key))

    def month_content(self, month_key: int, corrected: bool = False) -> DataFrame:
        """Read and conform one monthly file; a missing file raises before
        anything is written."""
        from fareline.sinks.store import MissingMonthError

        path = self.file_path(month_key)
        try:
            raw = read_trip_file(self.spark, path)
        except Exception as exc:
            raise MissingMonthError(f"cannot read {path}") from exc
        return conform(raw, source_month=month_key, stored=True)

    def months_content(self, months: DataFrame, corrected: bool = False) -> DataFrame:
        """Conformed content of the files of several months.  Each file keeps
        its own layout until conformed, so the month list (one row per
        month) is read on the driver to open the files."""
        keys = sorted({int(r[0]) for r in months.select("source_month").collect()})
        frames = [self.month_content(k) for k in keys]
        if not frames:
            return self.spark.createDataFrame([], STORED_TRIP_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def range_content(self, first: int, last: int) -> DataFrame:
        """Conformed content of every monthly file present from ``first`` to
        ``last`` (``yyyymm``, inclusive).  A file that is there but cannot be
        read raises."""
        from fareline.sinks.store import MissingMonthError

        months = []
        y, m = divmod(int(first), 100)
        while y * 100 + m <= int(last):
            months.append(y * 100 + m)
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        frames = []
        for key in months:
            try:
                frames.append(self.month_content(key))
            except MissingMonthError as exc:
                cause = exc.__cause__
                if not isinstance(cause, AnalysisException) or cause.getCondition() != "PATH_NOT_FOUND":
                    raise
        if not frames:
            raise FileNotFoundError(f"no monthly files from {first} to {last} under {self.root}")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
