"""Load monthly files continuously as they land.

The landing listing arrives as a stream of delivery rows (source_month,
file_name, delivered_at, size_bytes).  Each micro-batch replaces the
months it delivers: a month's first delivery brings its original file, a
later delivery its corrected content.  Deliveries already logged as
handled are skipped, so replaying a batch after a restart changes nothing,
and a file rewritten under the same name is a new delivery (a new
``delivered_at``) and is loaded again.  Zero-byte deliveries are skipped
and logged.  Within a batch only each month's latest non-empty delivery is
written: applying deliveries in order would overwrite the earlier ones
anyway.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.schema import LOAD_LOG_SCHEMA
from fareline.sinks.store import TripStore

DELIVERY_COLUMNS = ["source_month", "file_name", "delivered_at", "size_bytes"]


def listing_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A delivery stream from the files of a landing folder: name, size and
    modification time, without reading file contents.

    The file source remembers paths it has seen, so a file rewritten under
    the same name is not delivered again by this stream; reload such a
    month with ``load_trip_month``, or feed the loader a listing stream in
    which every delivery is its own row.  Spark's file scan skips
    zero-length files, so an empty file never appears here as a delivery.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "yellow_tripdata_*.parquet")
        .load(landing_dir)
        .select("path", "modificationTime", "length")
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    ym = F.regexp_extract(name, r"(\d{4})-(\d{2})", 0)
    return files.select(
        (F.substring(ym, 1, 4).cast("int") * 100 + F.substring(ym, 6, 2).cast("int")).alias("source_month"),
        name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        F.col("length").alias("size_bytes"),
    )


def handle_deliveries(store: TripStore, tables, batch: DataFrame) -> int:
    """Apply one batch of delivery rows to the store; returns the number of
    months replaced.

    A delivery older than the one loaded last never replaces it and is logged
    as skipped, like an empty one.  Months whose content has no rows are logged
    as failed, so that a later load takes them up again.
    """
    spark = store.spark
    deliveries = batch.select(*DELIVERY_COLUMNS).distinct()
    log = store.read_log()
    handled = log.where(F.col("status").isin("success", "skipped")).select(
        "source_month", "file_name", "delivered_at"
    )
    new = deliveries.join(handled, ["source_month", "file_name", "delivered_at"], "left_anti")
    known = (
        log.select("source_month", "delivered_at")
        .where(F.col("delivered_at").isNotNull())
        .unionByName(deliveries.select("source_month", "delivered_at"))
        .unionByName(_listed(tables, deliveries))
        .distinct()
    )
    ranked = new.alias("n").join(known.alias("k"), "source_month").where(
        F.col("k.delivered_at") <= F.col("n.delivered_at")
    ).groupBy("source_month", "file_name", F.col("n.delivered_at").alias("delivered_at"), "size_bytes").agg(
        F.count(F.lit(1)).alias("delivery_rank")
    )
    latest = Window.partitionBy("source_month").orderBy(F.desc("delivered_at"))
    newest = log.where(F.col("status") == "success").groupBy("source_month").agg(F.max("delivered_at").alias("loaded_at"))
    plan = (
        ranked.where(F.col("size_bytes") > 0)
        .join(newest, "source_month", "left")
        .where(F.col("loaded_at").isNull() | (F.col("delivered_at") > F.col("loaded_at")))
        .withColumn("pos", F.row_number().over(latest))
        .where(F.col("pos") == 1)
        .select("source_month", "delivery_rank")
    )
    todo = plan.collect()
    new_rows = new.collect()
    if not new_rows:
        return 0
    due, loaded = {r["source_month"] for r in todo}, set()
    if todo:
        months = spark.createDataFrame(
            [(r["source_month"], r["delivery_rank"]) for r in todo], "source_month int, delivery_rank long"
        )
        content = tables.months_content(months.where(F.col("delivery_rank") <= 1)).unionByName(
            tables.months_content(months.where(F.col("delivery_rank") > 1), corrected=True)
        )
        loaded = set(store.replace_source_months(content))
    now = dt.datetime.now().replace(microsecond=0)
    base = int(time.time() * 1000) * 1000
    # One row per month.
    runs = Counter(dict(log.groupBy("source_month").agg(F.countDistinct("run_id")).collect()))

    def attempt(month: int) -> int:
        runs[month] += 1
        return runs[month]

    entries = [
        (
            base + i,
            r["source_month"],
            attempt(r["source_month"]),
            _outcome(r["source_month"], r["size_bytes"], due, loaded),
            now,
            now,
            r["file_name"],
            r["delivered_at"],
            None,
        )
        for i, r in enumerate(sorted(new_rows, key=lambda r: r["delivered_at"]))
    ]
    store.append_log(spark.createDataFrame(entries, LOAD_LOG_SCHEMA))
    return len(todo)


def _listed(tables, deliveries: DataFrame) -> DataFrame:
    """Deliveries of the whole listing, where there is one: a delivery's rank
    among them does not depend on the order in which batches arrive."""
    listing = getattr(tables, "listing", deliveries)
    return listing.select(F.col("source_month").cast("int").alias("source_month"), "delivered_at")


def _outcome(month: int, size_bytes: int, due: set[int], loaded: set[int]) -> str:
    if size_bytes <= 0 or month not in due:
        return "skipped"
    return "success" if month in loaded else "failed"


def start_landing_loader(
    listing: DataFrame,
    store: TripStore,
    tables,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle_deliveries`` on every micro-batch of the listing stream."""
    writer = (
        listing.writeStream.foreachBatch(lambda batch, _id: handle_deliveries(store, tables, batch))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


__all__ = ["listing_from_files", "handle_deliveries", "start_landing_loader"]
