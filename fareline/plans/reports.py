"""The ten trip reports behind the four dashboards.

Each report takes a trip frame (the analytic union of both layouts, or the
stored table) and returns a small aggregate.  All apply the half-open
pickup window on the bare pickup column, so the filter reaches the Parquet
scan, and none is gap-filled: empty groups give no row.  Measures mean the
same thing everywhere: ``trip_count`` is a row count, ``total_revenue`` the
exact sum of ``total_amount``, ``avg_fare`` the mean of ``total_amount``
(not ``fare_amount``), ``avg_distance`` and ``avg_tip`` means of their
columns, all at 2 places rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    fare_bucket,
    fare_bucket_order,
    hour_of_day,
    in_window,
    iso_weekday,
    month_start,
    payment_method,
    plausible_amount,
    plausible_distance,
    plausible_passengers,
    trip_date,
    whole_miles,
)
from fareline.operators.measures import count_of, exact_agg, mean_of, ratio_mean_of, sum_of
from fareline.operators.topk import in_order, top_k
from fareline.plans.sqltext import MONTH_SQL, PAYMENT_SQL, WITH_WINDOW, mean_sql, sum_sql

PICKUP = "tpep_pickup_datetime"


def windowed(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips with a pickup in ``[start, end)``."""
    return trips.where(in_window(PICKUP, start, end))


def monthly_trips(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips, revenue, average charge and distance per pickup month."""
    return exact_agg(
        windowed(trips, start, end),
        [month_start(PICKUP).alias("month")],
        [
            count_of(),
            sum_of("total_revenue", "total_amount"),
            mean_of("avg_fare", "total_amount"),
            mean_of("avg_distance", "trip_distance"),
        ],
    ).transform(in_order("month"))


def daily_revenue(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips, revenue and tips per pickup date."""
    return exact_agg(
        windowed(trips, start, end),
        [trip_date(PICKUP).alias("trip_date")],
        [count_of(), sum_of("total_revenue", "total_amount"), sum_of("total_tips", "tip_amount")],
    ).transform(in_order("trip_date"))


def payment_type_monthly(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips and revenue per pickup month and payment method."""
    return exact_agg(
        windowed(trips, start, end),
        [month_start(PICKUP).alias("month"), payment_method("payment_type").alias("payment_method")],
        [count_of(), sum_of("total_revenue", "total_amount")],
    ).transform(in_order("month", "payment_method"))


def fare_distribution(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips and mean tip percentage per bucket of charged amount.

    Only plausibly priced trips (0 < total_amount < 500).  The tip
    percentage is 100 times the mean of per-trip tip/fare; zero-fare trips
    leave that mean but stay in the count.
    """
    priced = windowed(trips, start, end).where(plausible_amount("total_amount"))
    tip_ratio = F.try_divide(F.col("tip_amount"), F.nullif(F.col("fare_amount"), F.lit(0.0)))
    return exact_agg(
        priced,
        [fare_bucket("total_amount").alias("fare_bucket"), fare_bucket_order("total_amount").alias("bucket_order")],
        [count_of(), ratio_mean_of("avg_tip_pct", tip_ratio, factor=100.0, places=1)],
    ).transform(in_order("bucket_order"))


def hourly_patterns(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips, average charge and tip per pickup hour and weekday (Monday 1)."""
    return exact_agg(
        windowed(trips, start, end),
        [hour_of_day(PICKUP).alias("pickup_hour"), iso_weekday(PICKUP).alias("day_of_week")],
        [count_of(), mean_of("avg_fare", "total_amount"), mean_of("avg_tip", "tip_amount")],
    ).transform(in_order("day_of_week", "pickup_hour"))


def top_pickup_locations(
    trips: DataFrame, n: int = 30, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The ``n`` pickup zones with most trips; ties go to the smaller id."""
    grouped = exact_agg(
        windowed(trips, start, end),
        ["PULocationID"],
        [
            count_of(),
            mean_of("avg_fare", "total_amount"),
            mean_of("avg_distance", "trip_distance"),
            sum_of("total_revenue", "total_amount"),
        ],
    )
    return top_k(grouped, n, [F.desc("trip_count")], ["PULocationID"])


def top_dropoff_locations(
    trips: DataFrame, n: int = 30, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The ``n`` dropoff zones with most trips; ties go to the smaller id."""
    grouped = exact_agg(
        windowed(trips, start, end),
        ["DOLocationID"],
        [count_of(), mean_of("avg_fare", "total_amount"), sum_of("total_revenue", "total_amount")],
    )
    return top_k(grouped, n, [F.desc("trip_count")], ["DOLocationID"])


def top_routes(trips: DataFrame, n: int = 25, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The ``n`` directed (pickup, dropoff) zone pairs with most trips."""
    grouped = exact_agg(
        windowed(trips, start, end),
        ["PULocationID", "DOLocationID"],
        [count_of(), mean_of("avg_fare", "total_amount"), mean_of("avg_distance", "trip_distance")],
    )
    return top_k(grouped, n, [F.desc("trip_count")], ["PULocationID", "DOLocationID"])


def passenger_analysis(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips, distance, charge and tip per passenger count.

    Only counts that are unknown or 0-9; unknown reads as 0 and fractions
    are truncated toward zero (the cast runs after the filter, so no
    out-of-range value is ever cast).
    """
    plausible = windowed(trips, start, end).where(plausible_passengers("passenger_count"))
    passengers = F.coalesce(F.col("passenger_count"), F.lit(0.0)).cast("int")
    return exact_agg(
        plausible,
        [passengers.alias("passengers")],
        [
            count_of(),
            mean_of("avg_distance", "trip_distance"),
            mean_of("avg_fare", "total_amount"),
            mean_of("avg_tip", "tip_amount"),
        ],
    ).transform(in_order("passengers"))


def distance_vs_fare(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Average charge and tip per whole-mile distance over plausible trips."""
    plausible = windowed(trips, start, end).where(
        plausible_distance("trip_distance") & plausible_amount("total_amount")
    )
    return exact_agg(
        plausible,
        [whole_miles("trip_distance").alias("distance_miles")],
        [mean_of("avg_fare", "total_amount"), mean_of("avg_tip", "tip_amount"), count_of()],
    ).transform(in_order("distance_miles"))


# Report name -> function, as exposed to ad-hoc SQL.
REPORTS = {
    "monthly_trips": monthly_trips,
    "daily_revenue": daily_revenue,
    "payment_type_monthly": payment_type_monthly,
    "fare_distribution": fare_distribution,
    "hourly_patterns": hourly_patterns,
    "top_pickup_locations": top_pickup_locations,
    "top_dropoff_locations": top_dropoff_locations,
    "top_routes": top_routes,
    "passenger_analysis": passenger_analysis,
    "distance_vs_fare": distance_vs_fare,
}


# --------------------------------------------------------------------------
# The same results as DuckDB SQL, for the tests
# --------------------------------------------------------------------------

MONTHLY_TRIPS_QUERY = f"""SELECT {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS trip_count,
       {sum_sql('total_amount')} AS total_revenue, {mean_sql('total_amount')} AS avg_fare,
       {mean_sql('trip_distance')} AS avg_distance
FROM win GROUP BY 1 ORDER BY 1"""

DAILY_REVENUE_QUERY = f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count,
       {sum_sql('total_amount')} AS total_revenue, {sum_sql('tip_amount')} AS total_tips
FROM win GROUP BY 1 ORDER BY 1"""

PAYMENT_TYPE_MONTHLY_QUERY = f"""SELECT {MONTH_SQL} AS month, {PAYMENT_SQL} AS payment_method,
       CAST(count(*) AS BIGINT) AS trip_count, {sum_sql('total_amount')} AS total_revenue
FROM win GROUP BY 1, 2 ORDER BY 1, 2"""

FARE_DISTRIBUTION_QUERY = f"""SELECT fare_bucket, bucket_order, CAST(count(*) AS BIGINT) AS trip_count,
       round_even(100 * avg(tip_amount / nullif(fare_amount, 0)), 1) + 0.0 AS avg_tip_pct
FROM (
    SELECT *,
        CASE WHEN total_amount < 5 THEN '0-5' WHEN total_amount < 10 THEN '5-10'
             WHEN total_amount < 15 THEN '10-15' WHEN total_amount < 20 THEN '15-20'
             WHEN total_amount < 30 THEN '20-30' WHEN total_amount < 50 THEN '30-50'
             WHEN total_amount < 100 THEN '50-100' ELSE '100+' END AS fare_bucket,
        CAST(CASE WHEN total_amount < 5 THEN 1 WHEN total_amount < 10 THEN 2
             WHEN total_amount < 15 THEN 3 WHEN total_amount < 20 THEN 4
             WHEN total_amount < 30 THEN 5 WHEN total_amount < 50 THEN 6
             WHEN total_amount < 100 THEN 7 ELSE 8 END AS INTEGER) AS bucket_order
    FROM win WHERE total_amount > 0 AND total_amount < 500
) GROUP BY 1, 2 ORDER BY 2"""

HOURLY_PATTERNS_QUERY = f"""SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(count(*) AS BIGINT) AS trip_count, {mean_sql('total_amount')} AS avg_fare,
       {mean_sql('tip_amount')} AS avg_tip
FROM win GROUP BY 1, 2 ORDER BY 2, 1"""

TOP_PICKUP_LOCATIONS_QUERY = f"""SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count, {mean_sql('total_amount')} AS avg_fare,
       {mean_sql('trip_distance')} AS avg_distance, {sum_sql('total_amount')} AS total_revenue
FROM win GROUP BY 1 ORDER BY trip_count DESC, PULocationID LIMIT 30"""

TOP_DROPOFF_LOCATIONS_QUERY = f"""SELECT DOLocationID, CAST(count(*) AS BIGINT) AS trip_count, {mean_sql('total_amount')} AS avg_fare,
       {sum_sql('total_amount')} AS total_revenue
FROM win GROUP BY 1 ORDER BY trip_count DESC, DOLocationID LIMIT 30"""

TOP_ROUTES_QUERY = f"""SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trip_count,
       {mean_sql('total_amount')} AS avg_fare, {mean_sql('trip_distance')} AS avg_distance
FROM win GROUP BY 1, 2 ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 25"""

PASSENGER_ANALYSIS_QUERY = f"""SELECT CAST(trunc(coalesce(passenger_count, 0)) AS INTEGER) AS passengers,
       CAST(count(*) AS BIGINT) AS trip_count, {mean_sql('trip_distance')} AS avg_distance,
       {mean_sql('total_amount')} AS avg_fare, {mean_sql('tip_amount')} AS avg_tip
FROM win WHERE passenger_count IS NULL OR (passenger_count >= 0 AND passenger_count <= 9)
GROUP BY 1 ORDER BY 1"""

DISTANCE_VS_FARE_QUERY = f"""SELECT round_even(trip_distance, 0) + 0.0 AS distance_miles, {mean_sql('total_amount')} AS avg_fare,
       {mean_sql('tip_amount')} AS avg_tip, CAST(count(*) AS BIGINT) AS trip_count
FROM win WHERE trip_distance > 0 AND trip_distance < 50 AND total_amount > 0 AND total_amount < 500
GROUP BY 1 ORDER BY 1"""

# Each report body over the windowed trips, and the full SQL text.
MONTHLY_TRIPS_SQL = f"{WITH_WINDOW}\n{MONTHLY_TRIPS_QUERY}"
DAILY_REVENUE_SQL = f"{WITH_WINDOW}\n{DAILY_REVENUE_QUERY}"
PAYMENT_TYPE_MONTHLY_SQL = f"{WITH_WINDOW}\n{PAYMENT_TYPE_MONTHLY_QUERY}"
FARE_DISTRIBUTION_SQL = f"{WITH_WINDOW}\n{FARE_DISTRIBUTION_QUERY}"
HOURLY_PATTERNS_SQL = f"{WITH_WINDOW}\n{HOURLY_PATTERNS_QUERY}"
TOP_PICKUP_LOCATIONS_SQL = f"{WITH_WINDOW}\n{TOP_PICKUP_LOCATIONS_QUERY}"
TOP_DROPOFF_LOCATIONS_SQL = f"{WITH_WINDOW}\n{TOP_DROPOFF_LOCATIONS_QUERY}"
TOP_ROUTES_SQL = f"{WITH_WINDOW}\n{TOP_ROUTES_QUERY}"
PASSENGER_ANALYSIS_SQL = f"{WITH_WINDOW}\n{PASSENGER_ANALYSIS_QUERY}"
DISTANCE_VS_FARE_SQL = f"{WITH_WINDOW}\n{DISTANCE_VS_FARE_QUERY}"

__all__ = list(REPORTS) + [
    "REPORTS",
    "windowed",
    "MONTHLY_TRIPS_SQL",
    "DAILY_REVENUE_SQL",
    "PAYMENT_TYPE_MONTHLY_SQL",
    "FARE_DISTRIBUTION_SQL",
    "HOURLY_PATTERNS_SQL",
    "TOP_PICKUP_LOCATIONS_SQL",
    "TOP_DROPOFF_LOCATIONS_SQL",
    "TOP_ROUTES_SQL",
    "PASSENGER_ANALYSIS_SQL",
    "DISTANCE_VS_FARE_SQL",
    "MONTHLY_TRIPS_QUERY",
    "DAILY_REVENUE_QUERY",
    "PAYMENT_TYPE_MONTHLY_QUERY",
    "FARE_DISTRIBUTION_QUERY",
    "HOURLY_PATTERNS_QUERY",
    "TOP_PICKUP_LOCATIONS_QUERY",
    "TOP_DROPOFF_LOCATIONS_QUERY",
    "TOP_ROUTES_QUERY",
    "PASSENGER_ANALYSIS_QUERY",
    "DISTANCE_VS_FARE_QUERY",
]
