"""Chart result tables of the four dashboards.

A chart re-aggregates one report by the chart's dimensions with a metric
(MAX or AVG), orders by the metric descending and keeps at most
``row_limit`` rows; ties go to the smaller dimension values.  Most charts
see one report row per dimension value, so MAX changes nothing; the
average-fare-by-hour chart averages weekday figures with equal weight, and
two charts keep a subset of their report's rows.

Every function takes the report's DataFrame, so a dashboard computes each
report once and derives all of its charts from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.expressions import cents
from fareline.operators.topk import top_k
from fareline.plans import reports as R
from fareline.plans.sqltext import WITH_WINDOW


def chart_data(
    dataset: DataFrame,
    dims: list[str],
    metric: str,
    row_limit: int,
    how: str = "max",
    alias: str | None = None,
) -> DataFrame:
    """Re-aggregate ``dataset`` by ``dims`` and keep the ``row_limit`` rows
    with the largest metric, ties broken by ascending dimensions.

    ``how='avg'`` averages a two-decimal metric exactly: the sum of its
    cents divided by the row count, not rounded again.
    """
    out = alias or metric
    if how == "max":
        agg = F.max(metric).alias(out)
        grouped = dataset.groupBy(*dims).agg(agg)
    elif how == "avg":
        grouped = dataset.groupBy(*dims).agg(
            F.sum(cents(metric)).alias("__s"), F.count(metric).alias("__n")
        )
        grouped = grouped.select(
            *dims, (F.col("__s").cast("double") / (F.col("__n") * 100).cast("double") + F.lit(0.0)).alias(out)
        )
    else:
        raise ValueError(f"unknown chart metric {how}")
    return top_k(grouped, row_limit, [F.desc(out)], dims)


def chart_monthly_trip_count(monthly: DataFrame) -> DataFrame:
    """Trips per month, largest first (at most 100 months)."""
    return chart_data(monthly, ["month"], "trip_count", 100)


def chart_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Revenue per month, largest first (at most 100 months)."""
    return chart_data(monthly, ["month"], "total_revenue", 100)


def chart_daily_trips(daily: DataFrame) -> DataFrame:
    """Trips per day; counts only, no revenue."""
    return chart_data(daily, ["trip_date"], "trip_count", 2000)


# Payment method labels and the wide column names of their series.
PAYMENT_SERIES: list[tuple[str, str]] = [
    ("Credit Card", "credit_card"),
    ("Cash", "cash"),
    ("No Charge", "no_charge"),
    ("Dispute", "dispute"),
    ("Other", "other"),
]


def chart_payment_methods_over_time(payments: DataFrame) -> DataFrame:
    """Monthly trips per payment method, one column per method."""
    cells = top_k(
        payments.groupBy("month", "payment_method").agg(F.max("trip_count").alias("trip_count")),
        500,
        [F.desc("trip_count")],
        ["month", "payment_method"],
    )
    wide = cells.groupBy("month").pivot("payment_method", [label for label, _ in PAYMENT_SERIES]).agg(
        F.first("trip_count")
    )
    return wide.select("month", *[F.col(f"`{label}`").cast("long").alias(name) for label, name in PAYMENT_SERIES])


def chart_fare_bucket_counts(fares: DataFrame) -> DataFrame:
    """Trips per fare bucket, presented in bucket order."""
    return (
        fares.groupBy("fare_bucket", "bucket_order")
        .agg(F.max("trip_count").alias("trip_count"))
        .orderBy("bucket_order")
        .limit(20)
    )


def chart_tip_pct_by_bucket(fares: DataFrame) -> DataFrame:
    """Mean tip percentage per fare bucket, in bucket order (null stays null)."""
    return (
        fares.groupBy("fare_bucket", "bucket_order")
        .agg(F.max("avg_tip_pct").alias("avg_tip_pct"))
        .orderBy("bucket_order")
        .limit(20)
    )


def chart_avg_fare_by_hour(hourly: DataFrame) -> DataFrame:
    """Average charge per hour: the unweighted mean of the weekday figures."""
    return chart_data(hourly, ["pickup_hour"], "avg_fare", 24, how="avg")


def chart_avg_fare_over_time(monthly: DataFrame) -> DataFrame:
    """Mean charge per month, largest first (at most 100 months)."""
    return chart_data(monthly, ["month"], "avg_fare", 100)


def chart_top_pickup_zones(pickups: DataFrame) -> DataFrame:
    """Trips of the 30 busiest pickup zones."""
    return chart_data(pickups, ["PULocationID"], "trip_count", 30)


def chart_top_dropoff_zones(dropoffs: DataFrame) -> DataFrame:
    """Trips of the 30 busiest dropoff zones."""
    return chart_data(dropoffs, ["DOLocationID"], "trip_count", 30)


def chart_busiest_routes(routes: DataFrame) -> DataFrame:
    """All five route columns, busiest first."""
    return top_k(
        routes.select("PULocationID", "DOLocationID", "trip_count", "avg_fare", "avg_distance"),
        25,
        [F.desc("trip_count")],
        ["PULocationID", "DOLocationID"],
    )


def chart_revenue_by_pickup_zone(pickups: DataFrame) -> DataFrame:
    """15 of the 30 busiest pickup zones, the ones with most revenue."""
    return chart_data(pickups, ["PULocationID"], "total_revenue", 15)


def chart_trips_by_passengers(passengers: DataFrame) -> DataFrame:
    """Trips per passenger count, the 10 largest counts."""
    return chart_data(passengers, ["passengers"], "trip_count", 10)


def chart_fare_vs_distance(distances: DataFrame) -> DataFrame:
    """Average charge by whole-mile distance; at most 50 points."""
    return chart_data(distances, ["distance_miles"], "avg_fare", 50)


def chart_hour_weekday_heatmap(hourly: DataFrame) -> DataFrame:
    """Trips by hour (rows) and weekday day_1..day_7 (columns)."""
    cells = chart_data(hourly, ["pickup_hour", "day_of_week"], "trip_count", 200)
    wide = cells.groupBy("pickup_hour").pivot("day_of_week", list(range(1, 8))).agg(F.first("trip_count"))
    return wide.select("pickup_hour", *[F.col(str(d)).cast("long").alias(f"day_{d}") for d in range(1, 8)])


def chart_passenger_table(passengers: DataFrame) -> DataFrame:
    """The passenger report's five columns for the 10 smallest counts."""
    return passengers.select(
        "passengers", "trip_count", "avg_distance", "avg_fare", "avg_tip"
    ).orderBy("passengers").limit(10)


@dataclass(frozen=True)
class ChartSpec:
    dashboard: str
    chart: str
    report: str
    build: object
    # How many of the first columns identify a row.
    keys: int = 1


# Dashboards and their charts, in layout order.
DASHBOARDS: list[ChartSpec] = [
    ChartSpec("trip_volume", "chart_monthly_trip_count", "monthly_trips", chart_monthly_trip_count),
    ChartSpec("trip_volume", "chart_monthly_revenue", "monthly_trips", chart_monthly_revenue),
    ChartSpec("trip_volume", "chart_daily_trips", "daily_revenue", chart_daily_trips),
    ChartSpec("trip_volume", "chart_payment_methods_over_time", "payment_type_monthly", chart_payment_methods_over_time),
    ChartSpec("fare_analysis", "chart_fare_bucket_counts", "fare_distribution", chart_fare_bucket_counts),
    ChartSpec("fare_analysis", "chart_tip_pct_by_bucket", "fare_distribution", chart_tip_pct_by_bucket),
    ChartSpec("fare_analysis", "chart_avg_fare_by_hour", "hourly_patterns", chart_avg_fare_by_hour),
    ChartSpec("fare_analysis", "chart_avg_fare_over_time", "monthly_trips", chart_avg_fare_over_time),
    ChartSpec("geographic", "chart_top_pickup_zones", "top_pickup_locations", chart_top_pickup_zones),
    ChartSpec("geographic", "chart_top_dropoff_zones", "top_dropoff_locations", chart_top_dropoff_zones),
    ChartSpec("geographic", "chart_busiest_routes", "top_routes", chart_busiest_routes, keys=2),
    ChartSpec("geographic", "chart_revenue_by_pickup_zone", "top_pickup_locations", chart_revenue_by_pickup_zone),
    ChartSpec("passenger_distance", "chart_trips_by_passengers", "passenger_analysis", chart_trips_by_passengers),
    ChartSpec("passenger_distance", "chart_fare_vs_distance", "distance_vs_fare", chart_fare_vs_distance),
    ChartSpec("passenger_distance", "chart_hour_weekday_heatmap", "hourly_patterns", chart_hour_weekday_heatmap),
    ChartSpec("passenger_distance", "chart_passenger_table", "passenger_analysis", chart_passenger_table),
]

CHARTS = {spec.chart: spec for spec in DASHBOARDS}


def chart_from_trips(trips: DataFrame, chart: str) -> DataFrame:
    """One chart computed from trips with its report's default parameters."""
    spec = CHARTS[chart]
    return spec.build(R.REPORTS[spec.report](trips))


# --------------------------------------------------------------------------
# DuckDB SQL for each chart over its report's SQL, for the tests
# --------------------------------------------------------------------------


def _over(report_query: str, select: str) -> str:
    joiner = "" if select.startswith(",") else "\n"
    return f"{WITH_WINDOW},\nr AS ({report_query}){joiner}{select}"


CHART_MONTHLY_TRIP_COUNT_SQL = _over(
    R.MONTHLY_TRIPS_QUERY, "SELECT month, trip_count FROM r ORDER BY trip_count DESC, month LIMIT 100"
)
CHART_MONTHLY_REVENUE_SQL = _over(
    R.MONTHLY_TRIPS_QUERY, "SELECT month, total_revenue FROM r ORDER BY total_revenue DESC, month LIMIT 100"
)
CHART_DAILY_TRIPS_SQL = _over(
    R.DAILY_REVENUE_QUERY, "SELECT trip_date, trip_count FROM r ORDER BY trip_count DESC, trip_date LIMIT 2000"
)
CHART_PAYMENT_METHODS_OVER_TIME_SQL = _over(
    R.PAYMENT_TYPE_MONTHLY_QUERY,
    """, c AS (SELECT month, payment_method, trip_count FROM r
          ORDER BY trip_count DESC, month, payment_method LIMIT 500)
SELECT month,
       max(CASE WHEN payment_method = 'Credit Card' THEN trip_count END) AS credit_card,
       max(CASE WHEN payment_method = 'Cash' THEN trip_count END) AS cash,
       max(CASE WHEN payment_method = 'No Charge' THEN trip_count END) AS no_charge,
       max(CASE WHEN payment_method = 'Dispute' THEN trip_count END) AS dispute,
       max(CASE WHEN payment_method = 'Other' THEN trip_count END) AS other
FROM c GROUP BY month""",
)
CHART_FARE_BUCKET_COUNTS_SQL = _over(
    R.FARE_DISTRIBUTION_QUERY, "SELECT fare_bucket, bucket_order, trip_count FROM r ORDER BY bucket_order LIMIT 20"
)
CHART_TIP_PCT_BY_BUCKET_SQL = _over(
    R.FARE_DISTRIBUTION_QUERY, "SELECT fare_bucket, bucket_order, avg_tip_pct FROM r ORDER BY bucket_order LIMIT 20"
)
CHART_AVG_FARE_BY_HOUR_SQL = _over(
    R.HOURLY_PATTERNS_QUERY,
    """SELECT pickup_hour,
       CAST(sum(CAST(round_even(avg_fare * 100, 0) AS BIGINT)) AS DOUBLE) / (count(*) * 100) + 0.0 AS avg_fare
FROM r GROUP BY pickup_hour ORDER BY avg_fare DESC, pickup_hour LIMIT 24""",
)
CHART_AVG_FARE_OVER_TIME_SQL = _over(
    R.MONTHLY_TRIPS_QUERY, "SELECT month, avg_fare FROM r ORDER BY avg_fare DESC, month LIMIT 100"
)
CHART_TOP_PICKUP_ZONES_SQL = _over(
    R.TOP_PICKUP_LOCATIONS_QUERY,
    "SELECT PULocationID, trip_count FROM r ORDER BY trip_count DESC, PULocationID LIMIT 30",
)
CHART_TOP_DROPOFF_ZONES_SQL = _over(
    R.TOP_DROPOFF_LOCATIONS_QUERY,
    "SELECT DOLocationID, trip_count FROM r ORDER BY trip_count DESC, DOLocationID LIMIT 30",
)
CHART_BUSIEST_ROUTES_SQL = _over(
    R.TOP_ROUTES_QUERY,
    """SELECT PULocationID, DOLocationID, trip_count, avg_fare, avg_distance FROM r
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 25""",
)
CHART_REVENUE_BY_PICKUP_ZONE_SQL = _over(
    R.TOP_PICKUP_LOCATIONS_QUERY,
    "SELECT PULocationID, total_revenue FROM r ORDER BY total_revenue DESC, PULocationID LIMIT 15",
)
CHART_TRIPS_BY_PASSENGERS_SQL = _over(
    R.PASSENGER_ANALYSIS_QUERY,
    "SELECT passengers, trip_count FROM r ORDER BY trip_count DESC, passengers LIMIT 10",
)
CHART_FARE_VS_DISTANCE_SQL = _over(
    R.DISTANCE_VS_FARE_QUERY,
    "SELECT distance_miles, avg_fare FROM r ORDER BY avg_fare DESC, distance_miles LIMIT 50",
)
CHART_HOUR_WEEKDAY_HEATMAP_SQL = _over(
    R.HOURLY_PATTERNS_QUERY,
    """, c AS (SELECT pickup_hour, day_of_week, trip_count FROM r
          ORDER BY trip_count DESC, pickup_hour, day_of_week LIMIT 200)
SELECT pickup_hour,
       max(CASE WHEN day_of_week = 1 THEN trip_count END) AS day_1,
       max(CASE WHEN day_of_week = 2 THEN trip_count END) AS day_2,
       max(CASE WHEN day_of_week = 3 THEN trip_count END) AS day_3,
       max(CASE WHEN day_of_week = 4 THEN trip_count END) AS day_4,
       max(CASE WHEN day_of_week = 5 THEN trip_count END) AS day_5,
       max(CASE WHEN day_of_week = 6 THEN trip_count END) AS day_6,
       max(CASE WHEN day_of_week = 7 THEN trip_count END) AS day_7
FROM c GROUP BY pickup_hour""",
)
CHART_PASSENGER_TABLE_SQL = _over(
    R.PASSENGER_ANALYSIS_QUERY,
    "SELECT passengers, trip_count, avg_distance, avg_fare, avg_tip FROM r ORDER BY passengers LIMIT 10",
)

CHART_SQL = {name: globals()[name.upper() + "_SQL"] for name in CHARTS}
