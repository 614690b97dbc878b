"""Figures for readers outside the company: a price index that compares like
with like, and trip figures as fine as privacy allows.

Beside each plan is DuckDB SQL of the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.expressions import DEFAULT_END, DEFAULT_START, cents, exact_mean, month_start, plausible_amount, trip_date
from fareline.operators.joins import broadcast_if_small
from fareline.operators.multiset import distinct_rows
from fareline.operators.topk import in_order
from fareline.plans.reports import PICKUP, windowed
from fareline.plans.sqltext import MONTH_SQL, WITH_WINDOW, cents_sql

ROUTE = ["PULocationID", "DOLocationID"]


def like_for_like_fare_index(
    trips: DataFrame, base_year: int = 2019, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per pickup month, what its trips cost as a percentage of what the same
    routes cost in ``base_year``, so that longer or shorter trips do not count as
    a change in price.

    Only plausibly priced trips count.  Trips on routes without a trip in the base
    year are left out of the index, not of ``trip_count`` and ``avg_fare``.  Trips
    are summed per route and month first; base prices join these sums, not the trips.
    """
    priced = windowed(trips, start, end).where(plausible_amount("total_amount"))
    routes = priced.groupBy(month_start(PICKUP).alias("month"), *ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("charged")
    )
    # A route has one row per month.
    route, in_base = Window.partitionBy(*ROUTE), F.year("month") == base_year
    base = F.sum(F.when(in_base, F.col("charged"))).over(route) / F.sum(F.when(in_base, F.col("n"))).over(route)
    matched = F.col("base").isNotNull()
    return (
        routes.withColumn("base", base)
        .groupBy("month")
        .agg(
            F.sum("n").alias("trip_count"),
            F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("matched_trips"),
            exact_mean(F.sum("charged"), F.sum("n")).alias("avg_fare"),
            F.try_divide(100 * F.sum(F.when(matched, F.col("charged"))), F.sum(F.col("n") * F.col("base"))).alias("fare_index"),
        )
        .transform(in_order("month"))
    )


def open_data_release(
    trips: DataFrame, zones: DataFrame, least_trips: int = 10, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Trip counts and averages in groups of at least ``least_trips`` trips, each
    trip in the finest group that is large enough.

    Level 1 groups by pickup date and zones, level 2 by month and zones, level 3 by
    month and boroughs (null for zones missing from the lookup).  A trip
    that is in no large group even there is withheld.  Exact repeated rows are one trip.

    Trips are summed at level 1 once; the coarser levels add up those sums, at most
    one for each date and zone pair.
    """
    once = distinct_rows(windowed(trips, start, end), PICKUP, *ROUTE)
    fare, distance = cents("total_amount"), cents("trip_distance")
    sums = {"n": F.count(F.lit(1)), "fare": F.sum(fare), "fares": F.count(fare), "distance": F.sum(distance), "distances": F.count(distance)}
    finest = once.groupBy(trip_date(PICKUP).alias("date"), *ROUTE).agg(*[total.alias(name) for name, total in sums.items()])
    for zone, borough in zip(ROUTE, ("pickup_borough", "dropoff_borough")):
        finest = finest.join(broadcast_if_small(zones.select(F.col("LocationID").alias(zone), F.col("Borough").alias(borough))), zone, "left")
    boroughs = ["pickup_borough", "dropoff_borough"]

    def left_over(small: Column, *keys: str) -> Column:
        return F.sum(F.when(small, F.col("n"))).over(Window.partitionBy(*keys))

    small = F.col("n") < least_trips
    grouped = finest.withColumn("month", month_start("date")).withColumn("n2", left_over(small, "month", *ROUTE))
    grouped = grouped.withColumn("n3", left_over(small & (F.col("n2") < least_trips), "month", *boroughs))
    level = F.when(~small, 1).when(F.col("n2") >= least_trips, 2).when(F.col("n3") >= least_trips, 3)
    published = grouped.withColumn("level", level).where("level is not null")
    period = F.when(F.col("level") == 1, F.col("date")).otherwise(F.col("month"))
    ids = [F.when(F.col("level") < 3, F.col(zone)).alias(zone) for zone in ROUTE]
    return published.groupBy("level", period.alias("period"), *ids, *boroughs).agg(
        F.sum("n").alias("trip_count"),
        exact_mean(F.sum("fare"), F.sum("fares")).alias("avg_fare"),
        exact_mean(F.sum("distance"), F.sum("distances")).alias("avg_distance"),
    )


LIKE_FOR_LIKE_FARE_INDEX_SQL = f"""{WITH_WINDOW},
priced AS (SELECT {MONTH_SQL} AS month, PULocationID AS p, DOLocationID AS d, {cents_sql('total_amount')} AS c
           FROM win WHERE total_amount > 0 AND total_amount < 500),
base AS (SELECT p, d, avg(c) AS b FROM priced WHERE year(month) = 2019 GROUP BY 1, 2)
SELECT month, count(*) AS trip_count, count(b) AS matched_trips, round_even(sum(c) / count(*), 0) / 100 AS avg_fare,
       100 * sum(CASE WHEN b IS NOT NULL THEN c END) / sum(b) AS fare_index
FROM priced LEFT JOIN base USING (p, d) GROUP BY month ORDER BY month"""


def _released(level: int, period: str, ids: str, source: str) -> str:
    return f"""SELECT {level} AS level, {period} AS period, {ids}, pb AS pickup_borough, db AS dropoff_borough, count(*) AS trip_count,
       round_even(sum(f) / count(*), 0) / 100 AS avg_fare, round_even(sum(m) / count(*), 0) / 100 AS avg_distance
FROM {source} GROUP BY ALL HAVING count(*) >= 10"""


OPEN_DATA_RELEASE_SQL = f"""{WITH_WINDOW},
t AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, {MONTH_SQL} AS month, PULocationID AS p, DOLocationID AS d,
             a.Borough AS pb, b.Borough AS db, {cents_sql('total_amount')} AS f, {cents_sql('trip_distance')} AS m
      FROM (SELECT DISTINCT * FROM win) AS w
      LEFT JOIN taxi_zones a ON a.LocationID = w.PULocationID LEFT JOIN taxi_zones b ON b.LocationID = w.DOLocationID),
t2 AS (SELECT * FROM t QUALIFY count(*) OVER (PARTITION BY day, p, d) < 10),
t3 AS (SELECT * FROM t2 QUALIFY count(*) OVER (PARTITION BY month, p, d) < 10)
{_released(1, 'day', 'p AS PULocationID, d AS DOLocationID', 't')}
UNION ALL
{_released(2, 'month', 'p AS PULocationID, d AS DOLocationID', 't2')}
UNION ALL
{_released(3, 'month', 'CAST(NULL AS INTEGER) AS PULocationID, CAST(NULL AS INTEGER) AS DOLocationID', 't3')}"""
