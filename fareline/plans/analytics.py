"""Analytic reports beyond the dashboards: trends, ranks, percentiles,
zone and borough breakdowns, durations and fare checks.

Time-series steps (previous month, trailing 7 or 28 days) are expressed as
joins of a small daily or monthly aggregate against shifted copies of
itself, so no step needs a window without a partition key (which Spark
would run in a single task).  Percentiles come from per-month histograms
of exact cents, whose size is bounded by the value range, not the row
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    cents,
    duration_band,
    duration_band_order,
    duration_micros,
    exact_mean,
    from_units,
    hour_of_day,
    month_start,
    payment_method,
    ratio_half_even,
    trip_date,

)
from fareline.operators.joins import broadcast_if_small
from fareline.operators.measures import count_of, exact_agg, mean_of, sum_of
from fareline.operators.topk import in_order
from fareline.plans.reports import PICKUP, TOP_PICKUP_LOCATIONS_QUERY, top_pickup_locations, windowed
from fareline.plans.sqltext import MONTH_SQL, PAYMENT_SQL, TRIPS_CTE, WITH_WINDOW, cents_sql, mean_sql, sum_sql

# --------------------------------------------------------------------------
# Trends over time
# --------------------------------------------------------------------------


def monthly_counts(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def monthly_growth(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Month-over-month change in trip count; the previous calendar month
    must have trips, else prev_count and growth_pct are null.  Each count is
    sent to its own and to the following month, so trips are read once."""
    none = F.lit(None).cast("long")
    own = F.struct("month", "trip_count", none.alias("prev_count"))
    following = F.struct(F.add_months("month", 1).alias("month"), none.alias("trip_count"), F.col("trip_count").alias("prev_count"))
    joined = (
        monthly_counts(trips, start, end)
        .select(F.inline(F.array(own, following)))
        .groupBy("month")
        .agg(F.max("trip_count").alias("trip_count"), F.max("prev_count").alias("prev_count"))
        .where(F.col("trip_count").isNotNull())
    )
    return joined.select(
        "month",
        "trip_count",
        "prev_count",
        ratio_half_even(F.col("trip_count") - F.col("prev_count"), F.col("prev_count"), 100, 1).alias("growth_pct"),
    ).transform(in_order("month"))


def daily_cents(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return windowed(trips, start, end).groupBy(trip_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(cents("total_amount")).alias("revenue_cents")
    )


def rolling_weekly_revenue(
    trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = 7
) -> DataFrame:
    """Daily revenue with the total over that day and the ``days - 1`` days
    before it.  Each day's revenue is sent to the ``days`` dates it counts
    for, then summed per date: a bounded fan-out that stays distributed and
    reads the trips once."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    sent = daily_cents(trips, start, end).select("trip_date", "revenue_cents", ahead)
    own = F.col("ahead") == 0
    return (
        sent.groupBy(F.date_add("trip_date", F.col("ahead")).alias("trip_date"))
        .agg(
            F.sum("revenue_cents").alias("window_cents"),
            F.sum(F.when(own, F.col("revenue_cents"))).alias("revenue_cents"),
            F.max(own).alias("has_trips"),
        )
        .where("has_trips")
        .select(
            "trip_date",
            from_units(F.col("revenue_cents")).alias("total_revenue"),
            from_units(F.col("window_cents")).alias("revenue_7d"),
        )
        .transform(in_order("trip_date"))
    )


def cumulative_revenue_by_year(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Monthly revenue and year-to-date revenue at the end of each month."""
    monthly = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month")).agg(
        F.sum(cents("total_amount")).alias("c")
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month",
        from_units(F.col("c")).alias("total_revenue"),
        from_units(F.sum("c").over(ytd)).alias("ytd_revenue"),
    ).transform(in_order("month"))


def zone_monthly_rank(
    trips: DataFrame, n: int = 10, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The ``n`` busiest pickup zones of every month, ranked 1..n without
    ties (equal counts go to the smaller id).  Ranking runs on the
    (month, zone) aggregate, partitioned by month."""
    counts = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    w = Window.partitionBy("month").orderBy(F.desc("trip_count"), F.asc("PULocationID"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("month", "rank", "PULocationID", "trip_count")
        .transform(in_order("month", "rank"))
    )


def daily_count_anomalies(
    trips: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    lookback_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Days whose trip count lies ``threshold`` or more population standard
    deviations from the mean of the ``lookback_days`` days before it.

    Days without trips count 0; see ``count_anomalies`` for the scoring.
    """
    daily = daily_cents(trips, start, end).select("trip_date", "trip_count")
    return count_anomalies(daily, start, end, lookback_days, threshold)


def count_anomalies(
    daily: DataFrame, start: str, end: str, lookback_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Score daily counts (``trip_date, trip_count``) against the days before.

    Each day's count is sent to its own date and to the ``lookback_days``
    following ones, and one aggregation per date gives the count, the sum and
    the sum of squares.  They are exact integers of up to 38 digits, and so is
    the threshold test: (n*c - s)^2 >= t^2 * (n*q - s^2).
    """
    n = lookback_days
    first = F.to_date(F.lit(start[:10]))
    last = F.date_sub(F.to_date(F.lit(end[:10])), 1)
    calendar = daily.sparkSession.range(1).select(
        F.explode(F.sequence(first, last)).alias("trip_date"), F.lit(0).cast("long").alias("trip_count")
    )
    exact = F.col("trip_count").cast("decimal(19,0)")
    sent = daily.select("trip_date", "trip_count").unionByName(calendar).select(
        F.col("trip_date").alias("sent_from"), exact.alias("c"), F.explode(F.sequence(F.lit(0), F.lit(n))).alias("k")
    )
    before = F.col("k") > 0
    scored = (
        sent.groupBy(F.date_add("sent_from", F.col("k")).alias("trip_date"))
        .agg(
            F.sum(F.when(~before, F.col("c"))).alias("c"),
            F.sum(F.when(before, F.col("c"))).alias("s"),
            F.sum(F.when(before, F.col("c") * F.col("c"))).alias("q"),
        )
        .where((F.col("trip_date") >= F.date_add(first, n)) & (F.col("trip_date") <= last))
    )
    var_n2 = F.col("q") * n - F.col("s") * F.col("s")
    dev_n = F.col("c") * n - F.col("s")
    t2 = threshold * threshold
    return (
        scored.where((var_n2 > 0) & (dev_n.cast("double") * dev_n.cast("double") >= F.lit(t2) * var_n2.cast("double")))
        .select(
            "trip_date",
            F.col("c").cast("long").alias("trip_count"),
            (F.col("s").cast("double") / n).alias("baseline_mean"),
            (F.sqrt(var_n2.cast("double")) / n).alias("baseline_std"),
            (dev_n.cast("double") / F.sqrt(var_n2.cast("double"))).alias("z_score"),
        )
        .transform(in_order("trip_date"))
    )


# --------------------------------------------------------------------------
# Percentiles and estimates
# --------------------------------------------------------------------------


def fare_percentiles_monthly(
    trips: DataFrame,
    percents: tuple[int, ...] = (50, 90, 99),
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Exact nearest-rank percentiles of ``total_amount`` per month: pX is the
    smallest value with at least X% of the month's trips at or below it.

    Trips are first counted per (month, amount in cents); the cumulative
    counts then run over that histogram, partitioned by month.  Its size is
    bounded by the distinct amounts of a month, so a month holding a third
    of all trips still sorts only its distinct values.
    """
    hist = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month"), cents("total_amount").alias("v")).agg(
        F.count(F.lit(1)).alias("k")
    )
    upto = Window.partitionBy("month").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("month")
    ranked = hist.select("month", "v", F.sum("k").over(upto).alias("cum"), F.sum("k").over(whole).alias("n"))
    aggs = [F.first("n").alias("trip_count")]
    for p in percents:
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("v"))).alias(f"p{p}"))
    out = ranked.groupBy("month").agg(*aggs)
    return out.select(
        "month", "trip_count", *[from_units(F.col(f"p{p}")).alias(f"p{p}") for p in percents]
    ).transform(in_order("month"))


def approx_fare_quantiles_monthly(
    trips: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Monthly quantile estimates of ``total_amount`` from a mergeable sketch
    (rank error at most 1/accuracy of the month's trips)."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    grouped = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("total_amount", list(quantiles), accuracy).alias("q"),
    )
    return grouped.select(
        "month", "trip_count", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    ).transform(in_order("month"))


def approx_distinct_routes_monthly(
    trips: DataFrame, rsd: float = 0.01, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Exact monthly trips and a HyperLogLog++ estimate of distinct directed
    (pickup, dropoff) zone pairs; the sketches merge across tasks."""
    route = F.col("PULocationID").cast("long") * F.lit(4294967296) + (
        F.col("DOLocationID").cast("long") + F.lit(2147483648)
    )
    return (
        windowed(trips, start, end)
        .groupBy(month_start(PICKUP).alias("month"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.approx_count_distinct(route, rsd).alias("distinct_routes"))
        .transform(in_order("month"))
    )


def approx_zone_hour_demand(
    trips: DataFrame,
    fraction: float = 0.1,
    seed: int = 17,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Trips per pickup zone and hour of day estimated from a Bernoulli
    sample of ``fraction`` of the trips, scaled by 1/fraction."""
    sampled = windowed(trips, start, end).sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sampled.groupBy("PULocationID", hour_of_day(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("sampled_trips"))
        .select(
            "PULocationID",
            "pickup_hour",
            "sampled_trips",
            (F.col("sampled_trips") / F.lit(fraction)).alias("estimated_trips"),
        )
        .transform(in_order("PULocationID", "pickup_hour"))
    )


# --------------------------------------------------------------------------
# Zones and boroughs
# --------------------------------------------------------------------------


def _zone_names(zones: DataFrame, prefix: str) -> DataFrame:
    return broadcast_if_small(
        zones.select(
            F.col("LocationID").alias(f"{prefix}_id"),
            F.col("Borough").alias(f"{prefix}_borough"),
            F.col("Zone").alias(f"{prefix}_zone"),
        )
    )


def top_pickup_zones_named(
    trips: DataFrame, zones: DataFrame, n: int = 30, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The ``n`` busiest pickup zones with borough and zone names (NULL for
    ids missing from the lookup)."""
    top = top_pickup_locations(trips, n, start, end)
    names = _zone_names(zones, "pu")
    return (
        top.join(names, top["PULocationID"] == names["pu_id"], "left")
        .select(
            "PULocationID",
            F.col("pu_borough").alias("Borough"),
            F.col("pu_zone").alias("Zone"),
            "trip_count",
            "total_revenue",
        )
        .transform(in_order(F.desc("trip_count"), "PULocationID"))
    )


def borough_flow_matrix(
    trips: DataFrame, zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Trips and revenue between pickup and dropoff borough.  Trips are first
    reduced to (pickup zone, dropoff zone) totals, so the name lookups join a
    table bounded by the zone pairs, not the trips."""
    pairs = windowed(trips, start, end).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("c")
    )
    pu, do = _zone_names(zones, "pu"), _zone_names(zones, "do")
    named = pairs.join(pu, pairs["PULocationID"] == pu["pu_id"], "left").join(
        do, pairs["DOLocationID"] == do["do_id"], "left"
    )
    return (
        named.groupBy(F.col("pu_borough").alias("pickup_borough"), F.col("do_borough").alias("dropoff_borough"))
        .agg(F.sum("n").alias("trip_count"), F.sum("c").alias("c"))
        .select("pickup_borough", "dropoff_borough", "trip_count", from_units(F.col("c")).alias("total_revenue"))
        .transform(in_order("pickup_borough", "dropoff_borough"))
    )


def payment_mix_by_borough(
    trips: DataFrame, zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Share of each payment method among the trips picked up in a borough."""
    per_zone = windowed(trips, start, end).groupBy(
        "PULocationID", payment_method("payment_type").alias("payment_method")
    ).agg(F.count(F.lit(1)).alias("n"))
    pu = _zone_names(zones, "pu")
    per_borough = (
        per_zone.join(pu, per_zone["PULocationID"] == pu["pu_id"], "left")
        .groupBy(F.col("pu_borough").alias("pickup_borough"), "payment_method")
        .agg(F.sum("n").alias("trip_count"))
    )
    total = Window.partitionBy("pickup_borough")
    return per_borough.select(
        "pickup_borough",
        "payment_method",
        "trip_count",
        ratio_half_even(F.col("trip_count"), F.sum("trip_count").over(total), 100, 2).alias("share_pct"),
    ).transform(in_order("pickup_borough", "payment_method"))


def airport_trips_monthly(
    trips: DataFrame, zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Monthly trips that start or end in an airport zone (service_zone
    exactly 'Airports'), with their mean charge."""
    airports = broadcast_if_small(zones.where(F.col("service_zone") == "Airports").select("LocationID"))
    a_pu = airports.select(F.col("LocationID").alias("a_pu"))
    a_do = airports.select(F.col("LocationID").alias("a_do"))
    t = windowed(trips, start, end)
    flagged = t.join(a_pu, t["PULocationID"] == a_pu["a_pu"], "left").join(
        a_do, t["DOLocationID"] == a_do["a_do"], "left"
    )
    is_pu = F.col("a_pu").isNotNull()
    is_do = F.col("a_do").isNotNull()
    touched = is_pu | is_do
    grouped = flagged.where(touched).groupBy(month_start(PICKUP).alias("month")).agg(
        F.count(F.when(is_pu, 1)).alias("airport_pickups"),
        F.count(F.when(is_do, 1)).alias("airport_dropoffs"),
        F.count(F.lit(1)).alias("airport_trips"),
        F.sum(cents("total_amount")).alias("c"),
        F.count(cents("total_amount")).alias("k"),
    )
    return grouped.select(
        "month",
        "airport_pickups",
        "airport_dropoffs",
        "airport_trips",
        exact_mean(F.col("c"), F.col("k")).alias("avg_fare"),
    ).transform(in_order("month"))


def vendor_monthly_summary(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Monthly trips, revenue and mean distance per meter vendor."""
    return exact_agg(
        windowed(trips, start, end),
        [month_start(PICKUP).alias("month"), "VendorID"],
        [count_of(), sum_of("total_revenue", "total_amount"), mean_of("avg_distance", "trip_distance")],
    ).transform(in_order("month", "VendorID"))


# --------------------------------------------------------------------------
# Durations, speeds and fare parts
# --------------------------------------------------------------------------

MICROS = 1_000_000


def trip_duration_profile(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips and mean distance per band of dropoff-minus-pickup duration,
    exposing negative and multi-day durations.  Durations are exact
    microsecond differences; band edges are whole seconds."""
    secs = duration_micros(PICKUP, "tpep_dropoff_datetime").cast("double") / MICROS
    return exact_agg(
        windowed(trips, start, end),
        [duration_band(secs).alias("duration_band"), duration_band_order(secs).alias("band_order")],
        [count_of(), mean_of("avg_distance", "trip_distance")],
    ).transform(in_order("band_order"))


def implausible_speed_trips(
    trips: DataFrame, max_mph: int = 100, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per pickup month: trips, trips faster than ``max_mph`` (positive
    duration), and trips with distance but no positive duration.  The speed
    test is exact: distance_cents * 36e6 > max_mph * duration_us."""
    dur = duration_micros(PICKUP, "tpep_dropoff_datetime")
    dist_c = cents("trip_distance")
    # As decimals, absurd distances cannot overflow.
    too_fast = (dur > 0) & (dist_c.cast("decimal(20,0)") * F.lit(36_000_000) > dur.cast("decimal(20,0)") * max_mph)
    no_time = (F.col("trip_distance") > 0) & (dur <= 0)
    return (
        windowed(trips, start, end)
        .groupBy(month_start(PICKUP).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count(F.when(too_fast, 1)).alias("too_fast"),
            F.count(F.when(no_time, 1)).alias("no_time"),
        )
        .transform(in_order("month"))
    )


def tip_rate_by_zone_monthly(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per pickup month and zone, the card-paid trips (payment type 1, the
    only ones whose tips are recorded), how many were tipped, the tipped
    share in percent (2 places, half to even) and the mean tip."""
    card = windowed(trips, start, end).where(F.col("payment_type") == 1)
    grouped = card.groupBy(month_start(PICKUP).alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
        F.sum(cents("tip_amount")).alias("c"),
        F.count(cents("tip_amount")).alias("k"),
    )
    return grouped.select(
        "month",
        "PULocationID",
        "card_trips",
        "tipped_trips",
        ratio_half_even(F.col("tipped_trips"), F.col("card_trips"), 100, 2).alias("tip_rate_pct"),
        exact_mean(F.col("c"), F.col("k")).alias("avg_tip"),
    ).transform(in_order("month", "PULocationID"))


def congestion_fee_monthly(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per pickup month: trips, trips charged the congestion surcharge, their
    share in percent and the surcharge revenue (unreported fees count 0)."""
    fee = F.coalesce(F.col("congestion_surcharge"), F.lit(0.0))
    grouped = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count(F.when(fee > 0, 1)).alias("charged_trips"),
        F.sum(cents(fee)).alias("c"),
    )
    return grouped.select(
        "month",
        "trip_count",
        "charged_trips",
        ratio_half_even(F.col("charged_trips"), F.col("trip_count"), 100, 2).alias("charged_pct"),
        from_units(F.col("c")).alias("congestion_revenue"),
    ).transform(in_order("month"))


def airport_fee_monthly(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per pickup month: trips, trips charged the airport fee, their share in
    percent and the fee revenue.  Files of the older layout carry no fee, so
    their trips count as uncharged."""
    fee = F.coalesce(F.col("airport_fee"), F.lit(0.0))
    grouped = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count(F.when(fee > 0, 1)).alias("charged_trips"),
        F.sum(cents(fee)).alias("c"),
    )
    return grouped.select(
        "month",
        "trip_count",
        "charged_trips",
        ratio_half_even(F.col("charged_trips"), F.col("trip_count"), 100, 2).alias("charged_pct"),
        from_units(F.col("c")).alias("airport_fee_revenue"),
    ).transform(in_order("month"))


def vendor_store_and_forward_monthly(
    trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per pickup month and meter vendor: trips, trips held in the vehicle
    before sending (flag 'Y'), trips without a reported flag, and the held
    share of flagged trips in percent; a rising share points at meters
    losing their connection."""
    flag = F.col("store_and_fwd_flag")
    grouped = windowed(trips, start, end).groupBy(month_start(PICKUP).alias("month"), "VendorID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count(F.when(flag == "Y", 1)).alias("held_trips"),
        F.count(F.when(flag.isNull(), 1)).alias("unflagged_trips"),
    )
    return grouped.select(
        "month",
        "VendorID",
        "trip_count",
        "held_trips",
        "unflagged_trips",
        ratio_half_even(
            F.col("held_trips"), F.col("trip_count") - F.col("unflagged_trips"), 100, 2
        ).alias("held_pct"),
    ).transform(in_order("month", "VendorID"))


# Charged parts that should add up to total_amount.
FARE_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def fare_component_mismatch(trips: DataFrame) -> DataFrame:
    """Per source month: trips whose total differs from the sum of its parts
    (null parts count 0) by more than half a cent, and the summed absolute
    difference.  All arithmetic is in exact cents."""
    parts = sum((F.coalesce(cents(p), F.lit(0).cast("long")) for p in FARE_PARTS[1:]), F.coalesce(cents(FARE_PARTS[0]), F.lit(0).cast("long")))
    diff = F.abs(cents("total_amount") - parts)
    return (
        trips.groupBy("source_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(diff > 0, 1)).alias("mismatched"),
            F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0).cast("long")).alias("d"),
        )
        .select("source_month", "row_count", "mismatched", from_units(F.col("d")).alias("abs_difference"))
        .transform(in_order("source_month"))
    )


__all__ = [
    "monthly_growth",
    "rolling_weekly_revenue",
    "cumulative_revenue_by_year",
    "zone_monthly_rank",
    "daily_count_anomalies",
    "fare_percentiles_monthly",
    "approx_fare_quantiles_monthly",
    "approx_distinct_routes_monthly",
    "approx_zone_hour_demand",
    "top_pickup_zones_named",
    "borough_flow_matrix",
    "payment_mix_by_borough",
    "airport_trips_monthly",
    "vendor_monthly_summary",
    "trip_duration_profile",
    "implausible_speed_trips",
    "fare_component_mismatch",
    "tip_rate_by_zone_monthly",
    "congestion_fee_monthly",
    "airport_fee_monthly",
    "vendor_store_and_forward_monthly",
]


# --------------------------------------------------------------------------
# The same results as DuckDB SQL, for the tests
# --------------------------------------------------------------------------

MONTHLY_GROWTH_SQL = f"""{WITH_WINDOW},
m AS (SELECT {MONTH_SQL} AS month, count(*) AS n FROM win GROUP BY 1)
SELECT cur.month, CAST(cur.n AS BIGINT) AS trip_count, CAST(p.n AS BIGINT) AS prev_count,
       round_even(100.0 * (cur.n - p.n) / p.n, 1) + 0.0 AS growth_pct
FROM m cur LEFT JOIN m p ON p.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
ORDER BY 1"""

ROLLING_WEEKLY_REVENUE_SQL = f"""{WITH_WINDOW},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
             sum({cents_sql('total_amount')}) AS c FROM win GROUP BY 1)
SELECT a.trip_date, CAST(a.c AS DOUBLE) / 100 + 0.0 AS total_revenue,
       CAST(sum(b.c) AS DOUBLE) / 100 + 0.0 AS revenue_7d
FROM d a JOIN d b ON b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date
GROUP BY a.trip_date, a.c ORDER BY 1"""

CUMULATIVE_REVENUE_BY_YEAR_SQL = f"""{WITH_WINDOW},
m AS (SELECT {MONTH_SQL} AS month, sum({cents_sql('total_amount')}) AS c FROM win GROUP BY 1)
SELECT month, CAST(c AS DOUBLE) / 100 + 0.0 AS total_revenue,
       CAST(sum(c) OVER (PARTITION BY year(month) ORDER BY month) AS DOUBLE) / 100 + 0.0 AS ytd_revenue
FROM m ORDER BY 1"""

ZONE_MONTHLY_RANK_SQL = f"""{WITH_WINDOW},
c AS (SELECT {MONTH_SQL} AS month, PULocationID, count(*) AS n FROM win GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, PULocationID) AS rk FROM c)
SELECT month, CAST(rk AS INTEGER) AS rank, PULocationID, CAST(n AS BIGINT) AS trip_count
FROM r WHERE rk <= 10 ORDER BY 1, 2"""

DAILY_COUNT_ANOMALIES_SQL = f"""{WITH_WINDOW},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS n FROM win GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS trip_date
        FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) t(g)),
f AS (SELECT cal.trip_date, CAST(coalesce(d.n, 0) AS BIGINT) AS c FROM cal LEFT JOIN d USING (trip_date)),
b AS (SELECT trip_date, c,
        sum(c) OVER w AS s, sum(c * c) OVER w AS q
      FROM f WINDOW w AS (ORDER BY trip_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT trip_date, c AS trip_count, CAST(s AS DOUBLE) / 28 AS baseline_mean,
       sqrt(CAST(28 * q - s * s AS DOUBLE)) / 28 AS baseline_std,
       CAST(28 * c - s AS DOUBLE) / sqrt(CAST(28 * q - s * s AS DOUBLE)) AS z_score
FROM b
WHERE trip_date >= DATE '2019-01-29' AND 28 * q - s * s > 0
  AND CAST(28 * c - s AS DOUBLE) * CAST(28 * c - s AS DOUBLE) >= 9.0 * CAST(28 * q - s * s AS DOUBLE)
ORDER BY 1"""

FARE_PERCENTILES_MONTHLY_SQL = f"""{WITH_WINDOW},
r AS (SELECT {MONTH_SQL} AS month, total_amount,
        row_number() OVER (PARTITION BY {MONTH_SQL} ORDER BY total_amount) AS rn,
        count(*) OVER (PARTITION BY {MONTH_SQL}) AS n FROM win)
SELECT month, CAST(max(n) AS BIGINT) AS trip_count,
       min(CASE WHEN rn * 100 >= 50 * n THEN total_amount END) + 0.0 AS p50,
       min(CASE WHEN rn * 100 >= 90 * n THEN total_amount END) + 0.0 AS p90,
       min(CASE WHEN rn * 100 >= 99 * n THEN total_amount END) + 0.0 AS p99
FROM r GROUP BY 1 ORDER BY 1"""

TOP_PICKUP_ZONES_NAMED_SQL = f"""{WITH_WINDOW},
t AS ({TOP_PICKUP_LOCATIONS_QUERY})
SELECT t.PULocationID, z.Borough, z.Zone, t.trip_count, t.total_revenue
FROM t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
ORDER BY t.trip_count DESC, t.PULocationID"""

BOROUGH_FLOW_MATRIX_SQL = f"""{WITH_WINDOW}
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trip_count, {sum_sql('total_amount')} AS total_revenue
FROM win LEFT JOIN taxi_zones pz ON pz.LocationID = win.PULocationID
         LEFT JOIN taxi_zones dz ON dz.LocationID = win.DOLocationID
GROUP BY 1, 2 ORDER BY 1, 2"""

PAYMENT_MIX_BY_BOROUGH_SQL = f"""{WITH_WINDOW},
g AS (SELECT pz.Borough AS pickup_borough, {PAYMENT_SQL} AS payment_method, count(*) AS n
      FROM win LEFT JOIN taxi_zones pz ON pz.LocationID = win.PULocationID GROUP BY 1, 2)
SELECT pickup_borough, payment_method, CAST(n AS BIGINT) AS trip_count,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY pickup_borough), 2) + 0.0 AS share_pct
FROM g ORDER BY 1, 2"""

AIRPORT_TRIPS_MONTHLY_SQL = f"""{WITH_WINDOW},
a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
f AS (SELECT *, PULocationID IN (SELECT LocationID FROM a) AS ap,
             DOLocationID IN (SELECT LocationID FROM a) AS ad FROM win)
SELECT {MONTH_SQL} AS month, CAST(count(*) FILTER (WHERE ap) AS BIGINT) AS airport_pickups,
       CAST(count(*) FILTER (WHERE ad) AS BIGINT) AS airport_dropoffs,
       CAST(count(*) AS BIGINT) AS airport_trips, {mean_sql('total_amount')} AS avg_fare
FROM f WHERE ap OR ad GROUP BY 1 ORDER BY 1"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""{WITH_WINDOW}
SELECT {MONTH_SQL} AS month, VendorID, CAST(count(*) AS BIGINT) AS trip_count,
       {sum_sql('total_amount')} AS total_revenue, {mean_sql('trip_distance')} AS avg_distance
FROM win GROUP BY 1, 2 ORDER BY 1, 2"""

TRIP_DURATION_PROFILE_SQL = f"""{WITH_WINDOW},
d AS (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS secs FROM win)
SELECT CASE WHEN secs < 0 THEN 'negative' WHEN secs < 300 THEN '0-5m' WHEN secs < 900 THEN '5-15m'
            WHEN secs < 1800 THEN '15-30m' WHEN secs < 3600 THEN '30-60m' WHEN secs < 10800 THEN '1-3h'
            ELSE '3h+' END AS duration_band,
       CAST(CASE WHEN secs < 0 THEN 1 WHEN secs < 300 THEN 2 WHEN secs < 900 THEN 3
            WHEN secs < 1800 THEN 4 WHEN secs < 3600 THEN 5 WHEN secs < 10800 THEN 6
            ELSE 7 END AS INTEGER) AS band_order,
       CAST(count(*) AS BIGINT) AS trip_count, {mean_sql('trip_distance')} AS avg_distance
FROM d GROUP BY 1, 2 ORDER BY 2"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""{WITH_WINDOW},
d AS (SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM win)
SELECT {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE us > 0 AND trip_distance / (us / 3600e6) > 100) AS BIGINT) AS too_fast,
       CAST(count(*) FILTER (WHERE trip_distance > 0 AND us <= 0) AS BIGINT) AS no_time
FROM d GROUP BY 1 ORDER BY 1"""

FARE_COMPONENT_MISMATCH_SQL = f"""WITH {TRIPS_CTE},
d AS (SELECT source_month, abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
        + improvement_surcharge + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) AS diff
      FROM trips)
SELECT source_month, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE diff > 0.005) AS BIGINT) AS mismatched,
       round_even(coalesce(sum(diff) FILTER (WHERE diff > 0.005), 0), 2) + 0.0 AS abs_difference
FROM d GROUP BY 1 ORDER BY 1"""

TIP_RATE_BY_ZONE_MONTHLY_SQL = f"""{WITH_WINDOW}
SELECT {MONTH_SQL} AS month, PULocationID, CAST(count(*) AS BIGINT) AS card_trips,
       CAST(count(*) FILTER (WHERE tip_amount > 0) AS BIGINT) AS tipped_trips,
       round_even(100.0 * count(*) FILTER (WHERE tip_amount > 0) / count(*), 2) + 0.0 AS tip_rate_pct,
       {mean_sql('tip_amount')} AS avg_tip
FROM win WHERE payment_type = 1 GROUP BY 1, 2 ORDER BY 1, 2"""

CONGESTION_FEE_MONTHLY_SQL = f"""{WITH_WINDOW}
SELECT {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE coalesce(congestion_surcharge, 0) > 0) AS BIGINT) AS charged_trips,
       round_even(100.0 * count(*) FILTER (WHERE coalesce(congestion_surcharge, 0) > 0) / count(*), 2) + 0.0 AS charged_pct,
       {sum_sql('coalesce(congestion_surcharge, 0)')} AS congestion_revenue
FROM win GROUP BY 1 ORDER BY 1"""

AIRPORT_FEE_MONTHLY_SQL = f"""{WITH_WINDOW}
SELECT {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE coalesce(airport_fee, 0) > 0) AS BIGINT) AS charged_trips,
       round_even(100.0 * count(*) FILTER (WHERE coalesce(airport_fee, 0) > 0) / count(*), 2) + 0.0 AS charged_pct,
       {sum_sql('coalesce(airport_fee, 0)')} AS airport_fee_revenue
FROM win GROUP BY 1 ORDER BY 1"""

VENDOR_STORE_AND_FORWARD_MONTHLY_SQL = f"""{WITH_WINDOW}
SELECT {MONTH_SQL} AS month, VendorID, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS BIGINT) AS held_trips,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS unflagged_trips,
       round_even(100.0 * count(*) FILTER (WHERE store_and_fwd_flag = 'Y')
                  / nullif(count(store_and_fwd_flag), 0), 2) + 0.0 AS held_pct
FROM win GROUP BY 1, 2 ORDER BY 1, 2"""
