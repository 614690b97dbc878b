"""Where trips overlap, repeat or stand out: taxis under way at once, trips
that could share a taxi, pickups that no taxi nearby could serve, durations and charges per route, and how well past
demand predicts the next weeks.

Each plan splits its busiest groups: days into minutes, routes into hours or
value buckets.  Beside each plan is DuckDB SQL of the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    cents,
    duration_micros,
    epoch_micros,
    from_units,
    month_start,
    trip_date,
    ts_literal,
)
from fareline.operators.joins import broadcast_if_small
from fareline.operators.multiset import distinct_rows
from fareline.operators.percentiles import nearest_rank
from fareline.operators.topk import in_order
from fareline.plans.reports import PICKUP, windowed
from fareline.plans.sqltext import WITH_WINDOW, cents_sql

DROPOFF = "tpep_dropoff_datetime"
ROUTE = ["PULocationID", "DOLocationID"]
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


# --------------------------------------------------------------------------
# Trips under way at the same moment
# --------------------------------------------------------------------------


def peak_trips_under_way(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per date of ``[start, end)``, the largest number of trips under way at one
    instant, and the earliest such instant.

    A trip is under way from its pickup until just before its dropoff; trips of
    no or negative length, or of a day and more (meters left running), do not
    count.  Trips across midnight count on both dates.

    Every trip adds one at its start and takes one at its end.  These steps are
    summed per instant, then running sums go through the minutes of a date and
    through the instants of a minute, so no task sorts a whole busy day.
    """
    length = duration_micros(PICKUP, DROPOFF)
    rides = windowed(trips, start, end).where((length > 0) & (length < DAY)).select(F.col(PICKUP).alias("on"), F.col(DROPOFF).alias("off"))
    next_day = F.date_add(trip_date("on"), 1)
    overnight = F.col("off") > _midnight(next_day)

    def step(day: Column, at: Column, change: int) -> Column:
        return F.struct(day.alias("trip_date"), at.alias("instant"), F.lit(change).alias("change"))

    steps = F.array(
        step(trip_date("on"), F.col("on"), 1),
        # A trip still under way at midnight leaves its first date with that date.
        F.when(F.col("off") < _midnight(next_day), step(trip_date("on"), F.col("off"), -1)),
        F.when(overnight, step(next_day, _midnight(next_day), 1)),
        F.when(overnight, step(next_day, F.col("off"), -1)),
    )
    instants = (
        rides.select(F.inline(F.array_compact(steps)))
        .where(_midnight(F.col("trip_date")) < ts_literal(end))
        .groupBy("trip_date", "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", F.hour("instant") * 60 + F.minute("instant"))
    )
    before = Window.partitionBy("trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("trip_date", "minute").agg(F.sum("change").alias("net"))
    minutes = minutes.select("trip_date", "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("under_way"))
    upto = Window.partitionBy("trip_date", "minute").orderBy("instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("inside", F.sum("change").over(upto)).join(minutes, ["trip_date", "minute"])
    level = (F.col("under_way") + F.col("inside")).alias("level")
    best = F.max(F.struct(level, (-epoch_micros("instant")).alias("earliest"), F.col("instant"))).alias("best")
    return (
        running.groupBy("trip_date")
        .agg(best)
        .select("trip_date", F.col("best.level").cast("long").alias("peak_trips"), F.col("best.instant").alias("peak_at"))
        .transform(in_order("trip_date"))
    )


# --------------------------------------------------------------------------
# Trips that could share a taxi
# --------------------------------------------------------------------------


def shareable_trips_monthly(
    trips: DataFrame, apart_seconds: int = 300, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per pickup month: trips, trips that could share a taxi with another, and the
    most trips saved by pairing them.

    Two trips can share if they have the same route and month and their pickups
    are at most ``apart_seconds`` apart.  Exact repeated rows are one trip.
    Trips of a route whose neighbours are that close form a run; pairing
    neighbours saves half of a run, rounded down, and nothing saves more.

    Runs are found within each hour of a route first.  An hour has at most
    3600 / ``apart_seconds`` of them and one more, however many trips it has, so
    joining runs across hours sorts few rows per route and month.
    """
    gap = apart_seconds * SECOND
    once = distinct_rows(windowed(trips, start, end), PICKUP, *ROUTE)
    at = once.select(month_start(PICKUP).alias("month"), *ROUTE, epoch_micros(PICKUP).alias("at"))
    # Trips at the same instant need not be told apart.
    counted = at.groupBy("month", *ROUTE, "at").agg(F.count(F.lit(1)).alias("n"))
    hour = F.floor(F.col("at") / HOUR).alias("hour")
    runs = _runs(counted.select("month", *ROUTE, hour, F.col("at").alias("first"), F.col("at").alias("last"), "n"), ["month", *ROUTE, "hour"], gap)
    runs = _runs(runs, ["month", *ROUTE], gap)
    return (
        runs.groupBy("month")
        .agg(
            F.sum("n").alias("trip_count"),
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable_trips"),
            F.sum(F.call_function("div", F.col("n"), F.lit(2))).alias("trips_saved"),
        )
        .transform(in_order("month"))
    )


def _runs(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans (``first``, ``last``, ``n``) of each group joined wherever at most ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.when(F.col("first") - F.lag("last").over(order) <= gap, 0).otherwise(1)
    numbered = spans.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    joined = numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    return joined.drop("_run")


# --------------------------------------------------------------------------
# Pickups that no taxi nearby could serve
# --------------------------------------------------------------------------


def empty_drives_monthly(trips: DataFrame, wait_seconds: int = 900, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per zone and month, how many pickups needed an empty taxi from elsewhere, and
    how many taxis left empty after a dropoff.

    A taxi that ends a trip can serve one pickup in its zone up to ``wait_seconds``
    later in the same month.  ``served`` is the largest number of pickups
    served, which the taxi that has waited longest always taking the next trip gives.
    Exact repeated rows are one trip; trips that do not end after they start, and
    dropoffs from ``end`` on, do not count.

    Time is cut into spans of ``wait_seconds``, so the taxis that may still wait
    when a span begins are those that arrived in the span before, and all of them
    leave during it.  Each span is simulated twice, with none and with all of them
    waiting.  Every number between follows from these two: a further taxi first
    serves a pickup, beyond that waits until the end, and beyond that leaves.  So
    spans run side by side, and joining them takes one short list per zone and
    month, however many trips it has.
    """
    once = distinct_rows(windowed(trips, start, end), PICKUP, *ROUTE).where(duration_micros(PICKUP, DROPOFF) > 0)

    def event(zone: str, time: str, wait: int, *counts: int) -> Column:
        names = ("pickups", "dropoffs", "leaving")
        at = (epoch_micros(time) + wait * SECOND).alias("at")
        return F.struct(F.col(zone).alias("location_id"), month_start(time).alias("month"), at, *[F.lit(n).alias(name) for n, name in zip(counts, names)])

    ended = F.col(DROPOFF) < ts_literal(end)
    events = F.array(
        event("PULocationID", PICKUP, 0, 1, 0, 0),
        F.when(ended, event("DOLocationID", DROPOFF, 0, 0, 1, 0)),
        # Still there at this instant, gone right after it.
        F.when(ended, event("DOLocationID", DROPOFF, wait_seconds, 0, 0, 1)),
    )
    group = ["location_id", "month"]
    span = F.floor(F.col("at") / (wait_seconds * SECOND)).alias("span")
    sums = [F.sum(name).alias(name) for name in ("pickups", "dropoffs", "leaving")]
    instants = once.select(F.inline(F.array_compact(events))).groupBy(*group, span, "at").agg(*sums)
    spans = instants.groupBy(*group, "span").agg(*sums, F.array_sort(F.collect_list(F.struct("at", "pickups", "dropoffs", "leaving"))).alias("instants"))

    def state(recent: Column, waiting: Column, served: Column) -> Column:
        return F.struct(recent.alias("recent"), waiting.alias("waiting"), served.alias("served"))

    def instant(now: Column, e: Column) -> Column:
        there = now["waiting"] + e["dropoffs"]
        taken = F.least(there, e["pickups"])
        recent = now["recent"] + e["dropoffs"] - e["leaving"]
        return state(recent, F.least(there - taken, recent), now["served"] + taken)

    none = F.lit(0).cast("long")
    simulated = spans.select(
        *group, "span", "pickups", "dropoffs",
        F.aggregate("instants", state(F.col("leaving"), none, none), instant).alias("empty"),
        F.aggregate("instants", state(F.col("leaving"), F.col("leaving"), none), instant).alias("full"),
    )

    def follow(now: Column, s: Column) -> Column:
        most, least = s["full"], s["empty"]
        beyond = now["waiting"] - (most["served"] - least["served"])
        waiting = F.least(most["waiting"], least["waiting"] + F.greatest(beyond, none))
        return state(none, waiting, now["served"] + F.least(least["served"] + now["waiting"], most["served"]))

    months = simulated.groupBy(*group).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.array_sort(F.collect_list(F.struct("span", "empty", "full"))).alias("spans")
    )
    served = F.aggregate("spans", state(none, none, none), follow)["served"]
    return months.select(*group, "pickups", "dropoffs", served.alias("served")).select(
        "*", (F.col("pickups") - F.col("served")).alias("empty_arrivals"), (F.col("dropoffs") - F.col("served")).alias("empty_departures")
    ).transform(in_order(*group))


# --------------------------------------------------------------------------
# Durations and charges per route
# --------------------------------------------------------------------------


def zone_pair_duration_percentiles(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Median and 90th percentile duration of each directed zone pair, over the
    whole window (``pickup_year`` null) and for each year with trips.

    Percentiles are exact, by nearest rank over the delivered fractions of a
    second; only positive durations count.  Years are counted first, and the
    overall rows come from the same counts.
    """
    taken = duration_micros(PICKUP, DROPOFF)
    by_year = (
        windowed(trips, start, end)
        .where(taken > 0)
        .groupBy(*ROUTE, F.year(PICKUP).alias("year"), taken.alias("taken"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Year 0 stands for all years, as keys are not null.
    levels = by_year.select(*ROUTE, F.explode(F.array(F.col("year"), F.lit(0))).alias("year"), "taken", "n")
    levels = levels.groupBy(*ROUTE, "year", "taken").agg(F.sum("n").alias("n"))
    found = nearest_rank(levels, [*ROUTE, "year"], "taken", [50, 90], width=60 * SECOND)
    return found.select(
        *ROUTE,
        F.nullif("year", F.lit(0)).alias("pickup_year"),
        F.col("total").alias("trip_count"),
        (F.col("p50") / SECOND).alias("p50_seconds"),
        (F.col("p90") / SECOND).alias("p90_seconds"),
    ).transform(in_order(*ROUTE, "pickup_year"))


def route_charge_outliers(
    trips: DataFrame, times: int = 3, least_trips: int = 10, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Trips charged more than ``times`` the median of their route, for billing review.

    Only routes with ``least_trips`` trips or more and a positive median count.
    The median is exact, in cents.  It joins the trips as a table of one row per
    route, sent to every task while it is small, so trips are not shuffled.
    """
    window = windowed(trips, start, end)
    counts = window.groupBy(*ROUTE, cents("total_amount").alias("charge")).agg(F.count(F.lit(1)).alias("n")).where("charge is not null")
    medians = nearest_rank(counts, ROUTE, "charge", [50], width=100).where((F.col("total") >= least_trips) & (F.col("p50") > 0))
    judged = window.join(broadcast_if_small(medians), ROUTE).where(cents("total_amount") > times * F.col("p50"))
    return judged.select(
        "VendorID", PICKUP, DROPOFF, *ROUTE, "trip_distance", "total_amount", "source_month",
        F.col("total").alias("route_trips"), from_units(F.col("p50")).alias("route_median"),
    )


# --------------------------------------------------------------------------
# Accuracy of the demand forecast
# --------------------------------------------------------------------------


def demand_forecast_accuracy(trips: DataFrame, weeks: int = 4, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per pickup zone, how far the forecast of ``hourly_demand_forecast`` was off,
    had it been made for every hour since ``weeks`` weeks after ``start``.

    The forecast for an hour is the zone's mean demand at that hour in each of
    the weeks before.  Every hourly count is sent to the hours it is a forecast
    for; hours with neither trips nor forecast add no error, so there is no row
    for each zone and hour.  Errors are summed as whole numbers of trips times weeks.
    """
    hour = F.call_function("div", epoch_micros(PICKUP), F.lit(HOUR)).alias("hour")
    demand = windowed(trips, start, end).groupBy("PULocationID", hour).agg(F.count(F.lit(1)).alias("n"))
    ahead = F.explode(F.array(*[F.lit(7 * 24 * week) for week in range(weeks + 1)])).alias("ahead")
    sent = demand.select("PULocationID", "hour", "n", ahead)
    actual = F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)
    hours = sent.groupBy("PULocationID", (F.col("hour") + F.col("ahead")).alias("hour")).agg(
        F.sum(actual).alias("actual"), (F.sum("n") - F.sum(actual)).alias("forecast")
    )
    first = F.call_function("div", epoch_micros(ts_literal(start)), F.lit(HOUR)) + 7 * 24 * weeks
    tested = (F.col("hour") >= first) & (F.col("hour") * HOUR < epoch_micros(ts_literal(end)))
    error = F.when(tested, F.col("forecast") - weeks * F.col("actual")).otherwise(0)
    totals = hours.groupBy("PULocationID").agg(
        F.sum(F.when(tested, F.col("actual")).otherwise(0)).alias("actual_trips"),
        (F.sum(F.abs(error)) / weeks).alias("abs_error"),
        (F.sum(error) / weeks).alias("bias"),
    )
    percent = F.try_divide(100 * F.col("abs_error"), F.col("actual_trips")).alias("error_pct")
    return totals.select("*", percent).transform(in_order("PULocationID"))


# --------------------------------------------------------------------------
# DuckDB SQL of the same results
# --------------------------------------------------------------------------

PEAK_TRIPS_UNDER_WAY_SQL = f"""{WITH_WINDOW},
rides AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM win
          WHERE tpep_dropoff_datetime > tpep_pickup_datetime
            AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 24 HOUR),
parts AS (SELECT CAST(a AS DATE) AS d, a, b FROM rides
          UNION ALL
          SELECT CAST(b AS DATE), date_trunc('day', b), b FROM rides
          WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > date_trunc('day', b)),
steps AS (SELECT d, t, sum(s) AS s FROM (
            SELECT d, a AS t, 1 AS s FROM parts UNION ALL SELECT d, b, -1 FROM parts WHERE CAST(b AS DATE) = d)
          WHERE d < DATE '2024-01-01' GROUP BY 1, 2),
levels AS (SELECT d, t, sum(s) OVER (PARTITION BY d ORDER BY t) AS n FROM steps)
SELECT d AS trip_date, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(t, (-n, t)) AS peak_at
FROM levels GROUP BY d ORDER BY d"""

SHAREABLE_TRIPS_MONTHLY_SQL = f"""{WITH_WINDOW},
once AS (SELECT DISTINCT * FROM win),
t AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, PULocationID AS p, DOLocationID AS q,
             epoch_us(tpep_pickup_datetime) AS us FROM once),
g AS (SELECT *, CASE WHEN us - lag(us) OVER w <= 300000000 THEN 0 ELSE 1 END AS s
      FROM t WINDOW w AS (PARTITION BY month, p, q ORDER BY us)),
r AS (SELECT *, sum(s) OVER (PARTITION BY month, p, q ORDER BY us ROWS UNBOUNDED PRECEDING) AS run FROM g),
runs AS (SELECT month, count(*) AS n FROM r GROUP BY month, p, q, run)
SELECT month, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS shareable_trips,
       CAST(sum(n // 2) AS BIGINT) AS trips_saved
FROM runs GROUP BY month ORDER BY month"""

ZONE_PAIR_DURATION_PERCENTILES_SQL = f"""{WITH_WINDOW},
d AS (SELECT PULocationID, DOLocationID, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
             epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us
      FROM win WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT PULocationID, DOLocationID, pickup_year, count(*) AS trip_count,
       quantile_disc(us, 0.5) / 1e6 AS p50_seconds, quantile_disc(us, 0.9) / 1e6 AS p90_seconds
FROM d GROUP BY GROUPING SETS ((PULocationID, DOLocationID), (PULocationID, DOLocationID, pickup_year))"""

ROUTE_CHARGE_OUTLIERS_SQL = f"""{WITH_WINDOW},
m AS (SELECT PULocationID, DOLocationID, count(*) AS route_trips, quantile_disc({cents_sql('total_amount')}, 0.5) AS median
      FROM win GROUP BY 1, 2)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
       source_month, route_trips, median / 100 AS route_median
FROM win JOIN m USING (PULocationID, DOLocationID)
WHERE route_trips >= 10 AND median > 0 AND {cents_sql('total_amount')} > 3 * median"""

DEMAND_FORECAST_ACCURACY_SQL = f"""{WITH_WINDOW},
n AS (SELECT PULocationID AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM win GROUP BY 1, 2),
grid AS (SELECT z, h FROM (SELECT DISTINCT z FROM n),
         range(TIMESTAMP '2019-01-29', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR) AS r(h)),
e AS (SELECT z, coalesce(a.n, 0) AS actual,
             (coalesce(b.n, 0) + coalesce(c.n, 0) + coalesce(d.n, 0) + coalesce(f.n, 0)) / 4 AS forecast
      FROM grid LEFT JOIN n a USING (z, h)
      LEFT JOIN n b ON b.z = grid.z AND b.h = grid.h - INTERVAL 7 DAY
      LEFT JOIN n c ON c.z = grid.z AND c.h = grid.h - INTERVAL 14 DAY
      LEFT JOIN n d ON d.z = grid.z AND d.h = grid.h - INTERVAL 21 DAY
      LEFT JOIN n f ON f.z = grid.z AND f.h = grid.h - INTERVAL 28 DAY)
SELECT z AS PULocationID, CAST(sum(actual) AS BIGINT) AS actual_trips, sum(abs(forecast - actual)) AS abs_error,
       sum(forecast - actual) AS bias, 100 * sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS error_pct
FROM e GROUP BY z ORDER BY z"""
