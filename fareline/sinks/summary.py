"""A stored daily summary per pickup zone that follows corrections of the trips.

The summary is partitioned by pickup date.  When files are corrected, only the
dates that lose or gain trips are computed again and replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.expressions import trip_date
from fareline.operators.joins import broadcast_if_small
from fareline.operators.measures import count_of, exact_agg, sum_of
from fareline.operators.multiset import compare_multisets

SUMMARY_SCHEMA = "PULocationID int, trip_count long, total_revenue double, total_tips double, trip_date date"


def _pickup_date() -> Column:
    return trip_date("tpep_pickup_datetime").alias("trip_date")


def summarise(trips: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup date and zone; sums are exact."""
    measures = [count_of(), sum_of("total_revenue", "total_amount"), sum_of("total_tips", "tip_amount")]
    return exact_agg(trips, [_pickup_date(), "PULocationID"], measures)


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pickup dates on which two sets of trips differ, repeated rows counted."""
    differences = compare_multisets(before.withColumn("trip_date", _pickup_date()), after.withColumn("trip_date", _pickup_date()), ["trip_date"])
    return differences.where(F.col("removed_rows") + F.col("added_rows") > 0).select("trip_date")


class DailySummary:
    """The summary stored at ``path`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        stored = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path)
        return stored.select("trip_date", "PULocationID", "trip_count", "total_revenue", "total_tips")

    def _write(self, rows: DataFrame, mode: str) -> None:
        # One file per date.
        dealt = rows.repartition("trip_date").sortWithinPartitions("trip_date", "PULocationID")
        dealt.write.partitionBy("trip_date").mode("overwrite").option("partitionOverwriteMode", mode).parquet(self.path)
        self.spark.catalog.refreshByPath(self.path)

    def build(self, trips: DataFrame) -> None:
        """Compute the whole summary."""
        self._write(summarise(trips), "static")

    def apply_corrections(self, trips: DataFrame, corrected: DataFrame) -> DataFrame:
        """``corrected`` replaces all rows of its source months in ``trips``; returns the trips afterwards.

        Files also hold trips from outside their month, so the dates to compute
        again come from the rows that were removed or added.  Those dates follow
        from the trips alone: a run that was stopped, or a second one, replaces
        them with the same rows.
        """
        months = F.broadcast(corrected.select("source_month").distinct())
        after = trips.join(months, "source_month", "left_anti").unionByName(corrected)
        before = trips.join(months, "source_month", "left_semi").select(*corrected.columns)
        # One row per date.
        dates = [r[0] for r in changed_dates(before, corrected).collect()]
        listed = broadcast_if_small(self.spark.createDataFrame([(d,) for d in dates], "trip_date date"))
        on_dates = after.withColumn("_date", _pickup_date()).join(listed.toDF("_date"), "_date", "left_semi").drop("_date")
        if dates:
            self._write(summarise(on_dates), "dynamic")
        left = {r[0] for r in on_dates.select(_pickup_date()).distinct().collect()}
        stored = {r[0] for r in self.read().select("trip_date").distinct().collect()}
        for date in (set(dates) - left) & stored:
            # A date without trips has no rows; its partition becomes an empty file.
            empty = self.spark.createDataFrame([], SUMMARY_SCHEMA).drop("trip_date")
            empty.write.mode("overwrite").parquet(f"{self.path}/trip_date={date.isoformat()}")
        self.spark.catalog.refreshByPath(self.path)
        return after


REFRESH_TRIP_SUMMARY_SQL = """WITH
columns AS (SELECT tpep_pickup_datetime AS t, CAST(PULocationID AS INTEGER) AS PULocationID, total_amount, tip_amount, source_month FROM yellow_trips
            UNION ALL
            SELECT tpep_pickup_datetime, CAST(PULocationID AS INTEGER), total_amount, tip_amount, source_month FROM yellow_trips_legacy),
trips AS (SELECT * FROM columns WHERE source_month NOT IN (SELECT source_month FROM trip_redeliveries)
          UNION ALL
          SELECT tpep_pickup_datetime, PULocationID, total_amount, tip_amount, source_month FROM trip_redeliveries)
SELECT CAST(t AS DATE) AS trip_date, PULocationID, count(*) AS trip_count,
       CAST(sum(CAST(round_even(total_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 + 0.0 AS total_revenue,
       CAST(sum(CAST(round_even(tip_amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100 + 0.0 AS total_tips
FROM trips GROUP BY 1, 2"""
