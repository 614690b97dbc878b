"""Trips per pickup hour on the trip stream, with a lateness allowance.

An hour's count is emitted once the watermark (latest pickup seen minus
the allowance) passes the hour's end; rows for an hour already closed are
dropped.  Only pickups inside the report window feed the watermark, so a
meter clock set decades ahead cannot close every open hour at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.expressions import DEFAULT_END, DEFAULT_START, in_window
from fareline.streaming.trips import epoch_instant, instant_clock

PICKUP = "tpep_pickup_datetime"


def hourly_counts_stream(
    trips: DataFrame,
    lateness: str = "2 hours",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Append-mode hourly counts: hour_start, hour_end, trip_count."""
    timed = trips.where(in_window(PICKUP, start, end)).select(epoch_instant(PICKUP).alias("event_time"))
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return counted.select(
        instant_clock("hour.start").alias("hour_start"),
        instant_clock("hour.end").alias("hour_end"),
        "trip_count",
    )


def start_hourly_counts(
    trips: DataFrame,
    out_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Write closed hours to a Parquet table; the file sink's own log makes
    each batch's output visible exactly once."""
    writer = (
        hourly_counts_stream(trips, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


__all__ = ["hourly_counts_stream", "start_hourly_counts"]
