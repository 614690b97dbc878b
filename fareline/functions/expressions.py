"""Column expressions: time keys, exact-cent arithmetic, labels and buckets.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Timestamps are ``timestamp_ntz`` throughout:
clock values with no time zone, so no session zone or daylight-saving rule
can move a trip to another hour or day.

Money and distances arrive as doubles holding exact hundredths.  Sums are
taken over whole cents as longs, which makes them exact and independent of
the order in which partitions are combined; means are rounded half to even
from the exact quotient with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report window: pickups from the first bound inclusive to the second exclusive.
DEFAULT_START = "2019-01-01 00:00:00"
DEFAULT_END = "2024-01-01 00:00:00"

# Payment type codes and their labels; any other code, null included, is 'Other'.
PAYMENT_LABELS: list[tuple[int, str]] = [
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
]
OTHER_PAYMENT = "Other"

# Fare buckets over total_amount: (upper edge exclusive, label); last is open.
FARE_BUCKETS: list[tuple[float | None, str]] = [
    (5.0, "0-5"),
    (10.0, "5-10"),
    (15.0, "10-15"),
    (20.0, "15-20"),
    (30.0, "20-30"),
    (50.0, "30-50"),
    (100.0, "50-100"),
    (None, "100+"),
]

# Trip duration bands in seconds: (upper edge exclusive, label); last is open.
DURATION_BANDS: list[tuple[int | None, str]] = [
    (0, "negative"),
    (300, "0-5m"),
    (900, "5-15m"),
    (1800, "15-30m"),
    (3600, "30-60m"),
    (10800, "1-3h"),
    (None, "3h+"),
]

# Units of a human-readable byte size, each 1024 times the previous one.
SIZE_UNITS: list[str] = ["B", "KiB", "MiB", "GiB", "TiB"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Time keys
# --------------------------------------------------------------------------


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.lit(value).cast("timestamp_ntz")


def in_window(ts: Column | str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> Column:
    """Half-open pickup window ``start <= ts < end`` on the bare column, so
    Parquet scans receive it as a pushed filter."""
    c = col(ts)
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(ts)), "MM")


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a clock timestamp."""
    return F.to_date(col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of the clock time."""
    return F.hour(col(ts)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """Day of week, Monday 1 to Sunday 7."""
    return (F.weekday(col(ts)) + 1).cast("int")


def yyyymm(ts: Column | str) -> Column:
    """Integer month key, e.g. 202301."""
    c = col(ts)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_key_to_date(key: Column | str) -> Column:
    """First day of a ``yyyymm`` month key."""
    k = col(key)
    return F.make_date((k / 100).cast("int"), (k % 100).cast("int"), F.lit(1))


def whole_seconds(ts: Column | str) -> Column:
    """Cut a clock timestamp to whole seconds, staying zone-free."""
    c = col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a clock timestamp, computed
    from its date and clock fields so no session time zone (and no
    daylight-saving gap) can enter."""
    c = col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c).cast("long") * 60 + F.minute(c).cast("long")) * 60_000_000
    micros = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock + micros


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in microseconds, as a long."""
    return epoch_micros(end) - epoch_micros(start)


# --------------------------------------------------------------------------
# Exact cents and rounding
# --------------------------------------------------------------------------


def cents(x: Column | str, scale: int = 2) -> Column:
    """A value with ``scale`` exact decimals as a long count of its units.

    NaN, infinities and values beyond the long range become NULL rather
    than failing the job (casts raise under ANSI mode); means count only
    the values that converted.
    """
    return F.rint(col(x) * (10**scale)).try_cast("long")


def half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, exactly, for longs with den > 0."""
    r = F.pmod(num, den)
    q = F.call_function("div", num - r, den)
    twice = r * 2
    return (
        F.when(twice < den, q)
        .when(twice > den, q + 1)
        .otherwise(F.when(q % 2 == 0, q).otherwise(q + 1))
    )


def from_units(units: Column, scale: int = 2) -> Column:
    """Long units back to a double with ``scale`` decimals (plus 0.0 clears -0.0)."""
    return units.cast("double") / float(10**scale) + F.lit(0.0)


def exact_mean(sum_units: Column, count: Column, scale: int = 2) -> Column:
    """Mean of exact values from their unit sum and count, rounded half to
    even at ``scale`` decimals; null for an empty group."""
    n = count.cast("long")
    return F.when(n > 0, from_units(half_even_div(sum_units, n), scale))


def ratio_half_even(num: Column, den: Column, factor: int, scale: int) -> Column:
    """``factor * num / den`` rounded half to even at ``scale`` decimals,
    exactly; null when den is 0 or null."""
    mult = factor * 10**scale
    d = den.cast("long")
    n = num.cast("long") * mult
    # Keep the denominator positive for the floor-based rounding.
    sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, from_units(half_even_div(n * sign, d * sign), scale))


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals (of its scaled value)."""
    scale = float(10**places)
    return F.rint(col(x) * scale) / scale + F.lit(0.0)


def whole_miles(x: Column | str) -> Column:
    """Distance rounded to a whole number, half to even, kept as a double."""
    return F.rint(col(x)) + F.lit(0.0)


# --------------------------------------------------------------------------
# Labels and buckets
# --------------------------------------------------------------------------


def payment_method(code: Column | str) -> Column:
    """Payment label from the numeric code; null and unknown codes are 'Other'."""
    c = col(code)
    expr = None
    for value, label in PAYMENT_LABELS:
        expr = (F.when if expr is None else expr.when)(c == value, F.lit(label))
    return expr.otherwise(F.lit(OTHER_PAYMENT))


def _bucketed(x: Column, edges: list, numeric: bool) -> Column:
    expr = None
    for i, (upper, label) in enumerate(edges, start=1):
        value = F.lit(i) if numeric else F.lit(label)
        if upper is None:
            return expr.otherwise(value) if expr is not None else value
        expr = (F.when if expr is None else expr.when)(x < upper, value)
    return expr


def fare_bucket(amount: Column | str) -> Column:
    """Fare bucket label; an edge value goes to the higher bucket."""
    return _bucketed(col(amount), FARE_BUCKETS, numeric=False)


def fare_bucket_order(amount: Column | str) -> Column:
    """Position 1-8 of the fare bucket."""
    return _bucketed(col(amount), FARE_BUCKETS, numeric=True).cast("int")


def duration_band(seconds: Column) -> Column:
    return _bucketed(seconds, DURATION_BANDS, numeric=False)


def duration_band_order(seconds: Column) -> Column:
    return _bucketed(seconds, DURATION_BANDS, numeric=True).cast("int")


def readable_size(n_bytes: Column | str) -> Column:
    """Bytes in binary units with two decimals: the largest unit not above
    the value, e.g. 1536 gives '1.50 KiB'."""
    b = col(n_bytes).cast("double")
    expr = None
    for power in range(len(SIZE_UNITS) - 1, 0, -1):
        unit = float(1024**power)
        text = F.format_string("%.2f %s", b / unit, F.lit(SIZE_UNITS[power]))
        expr = (F.when if expr is None else expr.when)(b >= unit, text)
    base = F.format_string("%.2f %s", b, F.lit(SIZE_UNITS[0]))
    return expr.otherwise(base)


# --------------------------------------------------------------------------
# Plausibility rules used by the reports
# --------------------------------------------------------------------------


def plausible_amount(x: Column | str = "total_amount", low: float = 0.0, high: float = 500.0) -> Column:
    c = col(x)
    return (c > low) & (c < high)


def plausible_distance(x: Column | str = "trip_distance", low: float = 0.0, high: float = 50.0) -> Column:
    c = col(x)
    return (c > low) & (c < high)


def plausible_passengers(x: Column | str = "passenger_count", low: float = 0.0, high: float = 9.0) -> Column:
    c = col(x)
    return c.isNull() | ((c >= low) & (c <= high))


__all__ = [
    "DEFAULT_START",
    "DEFAULT_END",
    "PAYMENT_LABELS",
    "OTHER_PAYMENT",
    "FARE_BUCKETS",
    "DURATION_BANDS",
    "SIZE_UNITS",
    "ts_literal",
    "in_window",
    "month_start",
    "trip_date",
    "hour_of_day",
    "iso_weekday",
    "yyyymm",
    "month_key_to_date",
    "whole_seconds",
    "epoch_micros",
    "duration_micros",
    "cents",
    "half_even_div",
    "from_units",
    "exact_mean",
    "ratio_half_even",
    "round_half_even",
    "whole_miles",
    "payment_method",
    "fare_bucket",
    "fare_bucket_order",
    "duration_band",
    "duration_band_order",
    "readable_size",
    "plausible_amount",
    "plausible_distance",
    "plausible_passengers",
]
