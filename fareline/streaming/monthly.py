"""The monthly trip report kept current as trip files arrive.

The stream keeps one aggregation state row per pickup month (counts and
exact cent sums), so its state is bounded by the number of months.  Each
micro-batch emits the complete result and replaces the report table; rows
arriving late, in a later file than their pickup month, update their own
month.  The checkpoint holds source offsets and the state, so a restart
neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    cents,
    exact_mean,
    from_units,
    in_window,
    month_start,
)

PICKUP = "tpep_pickup_datetime"


def monthly_report_stream(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Streaming aggregate of the monthly report's running sums."""
    return (
        trips.where(in_window(PICKUP, start, end))
        .groupBy(month_start(PICKUP).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(cents("total_amount")).alias("amount_cents"),
            F.count(cents("total_amount")).alias("amount_n"),
            F.sum(cents("trip_distance")).alias("distance_cents"),
            F.count(cents("trip_distance")).alias("distance_n"),
        )
    )


def finish_monthly_report(sums: DataFrame) -> DataFrame:
    """Turn running sums into the report's columns."""
    return sums.select(
        "month",
        "trip_count",
        from_units(F.col("amount_cents")).alias("total_revenue"),
        exact_mean(F.col("amount_cents"), F.col("amount_n")).alias("avg_fare"),
        exact_mean(F.col("distance_cents"), F.col("distance_n")).alias("avg_distance"),
    )


def start_monthly_report(
    trips: DataFrame,
    report_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; every batch overwrites ``report_path`` with the
    full current report (an idempotent write, safe to repeat on retry)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish_monthly_report(batch).orderBy("month").write.mode("overwrite").parquet(report_path)

    writer = (
        monthly_report_stream(trips)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


__all__ = ["monthly_report_stream", "finish_monthly_report", "start_monthly_report"]
