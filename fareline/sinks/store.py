"""The trip store: Parquet partitioned by source file month and pickup month.

Layout under the store root::

    trips/source_month=YYYYMM/pickup_month=YYYYMM/part-*.parquet
    zones/part-*.parquet
    load_log/part-*.parquet
    declarations/part-*.parquet     columns of the tables as declared
    compactions/<run>/              copies of partitions while their files are merged

Partitioning by ``source_month`` first makes a month's reload a static
overwrite of one directory: rows of that file that were picked up in other
months are replaced with it, and rows other files contributed to the month
stay.  ``pickup_month`` below it lets report scans prune by pickup time.
Within each file rows are sorted by pickup zone and pickup time, so Parquet
min/max statistics skip row groups for zone and time filters.

Replacing writes are Spark writer overwrites of whole partition
directories (a backfill into months with nothing stored appends), so a
rerun after a failure replaces what a stopped run left behind.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.expressions import DEFAULT_END, DEFAULT_START, in_window
from fareline.schema import (
    DECLARATION_SCHEMA,
    LOAD_LOG_SCHEMA,
    PARTITION_COLUMNS,
    STORED_TRIP_SCHEMA,
    TRIP_COLUMN_NAMES,
    ZONE_SCHEMA,
)
from fareline.session import table_path
from fareline.sources.zones import conform_zones

PARTITION_DIR = re.compile(r"source_month=(\d+)/pickup_month=(-?\d+)$")

# Order of rows inside the stored files.
FILE_ORDER = ["PULocationID", "tpep_pickup_datetime"]

# Size that merged files should have.
FILE_BYTES = 128 * 1024 * 1024


class MissingMonthError(RuntimeError):
    """A month's file is absent or empty; nothing was deleted."""


class TripStore:
    """A trip store rooted at ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trips_path = table_path(self.root, "trips")
        self.zones_path = table_path(self.root, "zones")
        self.log_path = table_path(self.root, "load_log")
        self.declarations_path = table_path(self.root, "declarations")
        self.compactions_path = table_path(self.root, "compactions")

    # File system helpers ---------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _has_data(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        if not fs.exists(hpath):
            return False
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    def _months_at(self, pattern: str) -> list[tuple[int, int]]:
        """(source_month, pickup_month) of the partition directories that match."""
        path, fs = self._fs(table_path(self.trips_path, pattern))
        found = [PARTITION_DIR.search(str(st.getPath().toUri().getPath())) for st in fs.globStatus(path) or []]
        return sorted({(int(m.group(1)), int(m.group(2))) for m in found if m})

    def partitions(self, source_months: list[int] | None = None) -> list[tuple[int, int]]:
        """(source_month, pickup_month) of every partition directory, optionally only
        under the given source months.  Only directories are listed."""
        months = "*" if source_months is None else "{" + ",".join(map(str, sorted(set(source_months)))) + "}"
        return self._months_at(f"source_month={months}/pickup_month=*")

    def pickup_month_partitions(self, pickup_month: int) -> list[int]:
        """Source months that hold a partition directory for ``pickup_month``."""
        return [source for source, _ in self._months_at(f"source_month=*/pickup_month={int(pickup_month)}")]

    def partition_path(self, source_month: int, pickup_month: int | None = None) -> str:
        path = table_path(self.trips_path, f"source_month={int(source_month)}")
        if pickup_month is not None:
            path = table_path(path, f"pickup_month={int(pickup_month)}")
        return path

    # Creating ------------------------------------------------------------------------

    def create_tables(self) -> list[str]:
        """Create whichever of the three tables do not exist yet, empty and
        with their declared schemas; existing tables are left as they are,
        so this is safe to repeat.  Returns the tables it created."""
        made = []
        spark = self.spark
        for name, path, schema in (
            ("trips", self.trips_path, STORED_TRIP_SCHEMA),
            ("zones", self.zones_path, ZONE_SCHEMA),
            ("load_log", self.log_path, LOAD_LOG_SCHEMA),
        ):
            hpath, fs = self._fs(path)
            if fs.exists(hpath):
                continue
            writer = spark.createDataFrame([], schema).write.mode("errorifexists")
            if name == "trips":
                writer = writer.partitionBy("source_month", "pickup_month")
            writer.parquet(path)
            made.append(name)
        if not self._has_data(self.declarations_path):
            declared = [
                (name, field.name, position, field.dataType.simpleString(), field.nullable)
                for name, schema in (("trips", STORED_TRIP_SCHEMA), ("taxi_zones", ZONE_SCHEMA))
                for position, field in enumerate(schema, start=1)
            ]
            spark.createDataFrame(declared, DECLARATION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.declarations_path)
        self.refresh()
        return made

    def declared_columns(self) -> DataFrame:
        """Each column's type and whether it may be null, as the tables were created.

        Parquet reads call every column nullable, so the declaration is a table of its own."""
        return self.spark.read.schema(DECLARATION_SCHEMA).parquet(self.declarations_path)

    # Reading -----------------------------------------------------------------------

    def read_trips(self) -> DataFrame:
        """The stored trips with their two partition columns."""
        if not self._has_data(self.trips_path):
            return self.spark.createDataFrame([], STORED_TRIP_SCHEMA)
        trips = self.spark.read.schema(STORED_TRIP_SCHEMA).option("basePath", self.trips_path).parquet(self.trips_path)
        for copy in self._unfinished_compactions():
            # Their partitions may be half replaced; the copies are whole.
            rows = self._copied(copy)
            months = F.broadcast(rows.select(*PARTITION_COLUMNS).distinct())
            trips = trips.join(months, PARTITION_COLUMNS, "left_anti").unionByName(rows)
        return trips.select(*STORED_TRIP_SCHEMA.fieldNames())

    def scan_trips(self, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
        """Stored trips picked up in ``[start, end)``.  The pickup bound is
        repeated on ``pickup_month``, from the month of ``start`` to that of the last
        instant before ``end``, so no partition without such trips is opened."""
        last = dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
        lo = int(start[:4]) * 100 + int(start[5:7])
        hi = last.year * 100 + last.month
        return (
            self.read_trips()
            .where((F.col("pickup_month") >= lo) & (F.col("pickup_month") <= hi))
            .where(in_window("tpep_pickup_datetime", start, end))
        )

    def read_zones(self) -> DataFrame:
        if not self._has_data(self.zones_path):
            return self.spark.createDataFrame([], ZONE_SCHEMA)
        return self.spark.read.schema(ZONE_SCHEMA).parquet(self.zones_path)

    def read_log(self) -> DataFrame:
        if not self._has_data(self.log_path):
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.log_path)

    def refresh(self) -> None:
        """Drop cached file listings so later reads see the new files."""
        for path in (self.trips_path, self.zones_path, self.log_path):
            self.spark.catalog.refreshByPath(path)

    # Writing ------------------------------------------------------------------------

    def _empty_partition(self, source_month: int, pickup_month: int) -> None:
        """Replace one partition's files with an empty file (Spark overwrite)."""
        empty = self.spark.createDataFrame([], STORED_TRIP_SCHEMA).select(*TRIP_COLUMN_NAMES)
        empty.write.mode("overwrite").parquet(self.partition_path(source_month, pickup_month))

    @staticmethod
    def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
        """Range-partition on ``keys`` plus a per-row salt and sort each task's
        rows by ``keys``.  The salt splits a run of identical keys (a zone
        hour or a row copied many times) across tasks.  It is derived from the
        input split and row position; the content passed here is read from
        files through narrow steps (or from a staging table), so a retried
        task recomputes the same value."""
        salt = F.monotonically_increasing_id()
        return df.repartitionByRange(*keys, salt).sortWithinPartitions(*keys)

    def replace_source_month(self, content: DataFrame, source_month: int) -> None:
        """Make ``content`` the whole of source month ``source_month``.

        Fails before deleting anything if the content is empty.  The
        month's directory is overwritten statically, so its earlier rows of
        every pickup month go, and no other source month is touched.
        """
        self.finish_compactions()
        rows = content.where(F.col("source_month") == int(source_month))
        if rows.isEmpty():
            raise MissingMonthError(f"no trip rows for source month {source_month}")
        ordered = self._ordered(rows.drop("source_month"), ["pickup_month"] + FILE_ORDER)
        ordered.write.mode("overwrite").partitionBy("pickup_month").parquet(self.partition_path(source_month))
        self.refresh()

    def replace_source_months(self, content: DataFrame, months: list[int] | None = None) -> list[int]:
        """Make ``content`` the whole of every source month it holds.

        One shuffle and one write for all months: partitions present in the
        content are replaced by dynamic overwrite, and partitions of those
        months that the content no longer has are emptied first.  Source
        months absent from the content are left as they are.  ``months``
        may name the source months the content can hold (a backfill range);
        when the store has nothing stored for them, the pass that lists the
        content's partitions is skipped and the rows are appended, as there
        is nothing to replace.  A run stopped midway leaves partitions
        behind, so its rerun takes the replacing path.
        """
        self.finish_compactions()
        if months is not None and not self.partitions(months):
            if len(months) == 1:
                self.append_source_month(content, months[0])
            else:
                self._write_months(content, replace=False)
            return sorted({s for s, _ in self.partitions(months)})
        keys = sorted(
            (r[0], r[1]) for r in content.select("source_month", "pickup_month").distinct().collect()
        )
        present = sorted({s for s, _ in keys})
        if not present:
            return []
        if len(present) == 1:
            # A constant source month would drop the sort of the shared write.
            self.replace_source_month(content, present[0])
            return present
        wanted = set(keys)
        for s, p in self.partitions(present):
            if (s, p) not in wanted:
                self._empty_partition(s, p)
        self._write_months(content)
        return present

    def _write_months(self, content: DataFrame, replace: bool = True) -> None:
        ordered = self._ordered(
            content.select(*STORED_TRIP_SCHEMA.fieldNames()), ["source_month", "pickup_month"] + FILE_ORDER
        )
        writer = ordered.write.partitionBy("source_month", "pickup_month")
        if replace:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.trips_path)
        else:
            writer.mode("append").parquet(self.trips_path)
        self.refresh()

    def append_source_month(self, content: DataFrame, source_month: int) -> None:
        """Add ``content`` to source month ``source_month`` without removing
        anything: the plain insert, which duplicates rows when repeated."""
        self.finish_compactions()
        rows = content.where(F.col("source_month") == int(source_month)).drop("source_month")
        ordered = self._ordered(rows, ["pickup_month"] + FILE_ORDER)
        ordered.write.mode("append").partitionBy("pickup_month").parquet(self.partition_path(source_month))
        self.refresh()

    def append_months(self, content: DataFrame) -> None:
        """Add ``content`` to its source months without removing anything."""
        self.finish_compactions()
        self._write_months(content, replace=False)

    def drop_pickup_month(self, pickup_month: int) -> list[int]:
        """Remove every stored trip picked up in ``pickup_month``, whichever
        file it came from; returns the source months touched."""
        self.finish_compactions()
        touched = self.pickup_month_partitions(pickup_month)
        for s in touched:
            self._empty_partition(s, pickup_month)
        self.refresh()
        return touched

    # Merging files -------------------------------------------------------------------

    def partition_files(self) -> DataFrame:
        """``source_month, pickup_month, files, bytes`` of every partition, from file names and sizes alone."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.trips_path)
        )
        months = [F.regexp_extract("path", rf"/{c}=(-?\d+)/", 1).try_cast("int").alias(c) for c in PARTITION_COLUMNS]
        found = files.select(*months, "length").where(F.col(PARTITION_COLUMNS[1]).isNotNull())
        return found.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES) -> list[tuple[int, int]]:
        """Merge the files of partitions that hold more than they need at
        ``file_bytes`` each; returns the partitions rewritten.

        Their rows are first copied whole.  While the copy is marked unfinished,
        readers take these partitions from it, and the next write or compaction
        finishes the replacement, so a stop at any point neither loses nor
        doubles a trip.  Copies stay in the store's ``compactions`` folder.
        """
        self.finish_compactions()
        needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)).cast("int").alias("needed")
        todo = self.partition_files().select(*PARTITION_COLUMNS, "files", needed).where(F.col("files") > F.col("needed"))
        # One row per partition to merge.
        merges = [tuple(r) for r in todo.select(*PARTITION_COLUMNS, "needed").collect()]
        if merges:
            copy = table_path(self.compactions_path, uuid.uuid4().hex)
            plan = self.spark.createDataFrame(merges, "source_month int, pickup_month int, needed int")
            self.read_trips().join(F.broadcast(plan), PARTITION_COLUMNS).write.parquet(table_path(copy, "rows"))
            self._finish(copy)
        return sorted((source, pickup) for source, pickup, _ in merges)

    def _copied(self, copy: str, extra: list[T.StructField] = []) -> DataFrame:
        schema = T.StructType(STORED_TRIP_SCHEMA.fields + extra)
        return self.spark.read.schema(schema).parquet(table_path(copy, "rows"))

    def _unfinished_compactions(self) -> list[str]:
        """Copies that were written whole, but not marked as finished."""
        found = []
        for part in ("rows", "finished"):
            path, fs = self._fs(table_path(self.compactions_path, "*", part, "_SUCCESS"))
            found.append({str(st.getPath().getParent().getParent()) for st in fs.globStatus(path) or []})
        return sorted(found[0] - found[1])

    def finish_compactions(self) -> None:
        """Complete the replacements that a stop has left unfinished."""
        for copy in self._unfinished_compactions():
            self._finish(copy)

    def _finish(self, copy: str) -> None:
        rows = self._copied(copy, [T.StructField("needed", T.IntegerType())])
        # One task writes each file; large partitions are dealt evenly over theirs.
        file = F.pmod(F.monotonically_increasing_id(), F.col("needed"))
        merged = rows.withColumn("_file", file).repartition(*PARTITION_COLUMNS, "_file")
        merged = merged.sortWithinPartitions(*PARTITION_COLUMNS, *FILE_ORDER).select(*STORED_TRIP_SCHEMA.fieldNames())
        writer = merged.write.partitionBy(*PARTITION_COLUMNS).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.trips_path)
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(table_path(copy, "finished"))
        self.refresh()

    def rewrite_trips(self, rows: DataFrame) -> None:
        """Replace the stored partitions ``rows`` covers with ``rows``.

        ``rows`` must not read from the store's own files lazily; when it is
        derived from the store, write it to a staging table first and pass
        that table.
        """
        self.replace_source_months(rows)

    def replace_zones(self, zones: DataFrame) -> int:
        """Truncate and reload the zone table, ordered by LocationID; returns
        the stored row count."""
        conform_zones(zones).orderBy("LocationID").write.mode("overwrite").parquet(self.zones_path)
        self.refresh()
        return self.read_zones().count()

    def append_log(self, entries: DataFrame) -> None:
        entries.select(*LOAD_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(self.log_path)
        self.refresh()


__all__ = ["TripStore", "MissingMonthError", "FILE_ORDER"]
