"""DuckDB SQL fragments shared by the check SQL of the jobs.

The jobs are DataFrame plans; beside many of them sits a SQL text that
computes the same result in DuckDB over the same landing tables (registered
as views under their table names).  The tests run both and compare.  These
fragments keep that SQL readable: the union of both trip layouts, the
report window, exact-cent sums and half-even means.
"""

from __future__ import annotations

# Both trip layouts matched by name, values as delivered.
TRIPS_CTE = """trips AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           source_month
    FROM yellow_trips
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
           store_and_fwd_flag, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
           CAST(payment_type AS DOUBLE), fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, 0.0 AS improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee AS airport_fee, source_month
    FROM yellow_trips_legacy
)"""

# Trips inside the default report window.
WINDOW_CTE = """win AS (
    SELECT * FROM trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
)"""

WITH_WINDOW = f"WITH {TRIPS_CTE},\n{WINDOW_CTE}"


def cents_sql(column: str) -> str:
    return f"CAST(round_even({column} * 100, 0) AS BIGINT)"


def sum_sql(column: str) -> str:
    """Exact sum of a two-decimal column, as a double."""
    return f"(CAST(sum({cents_sql(column)}) AS DOUBLE) / 100 + 0.0)"


def mean_sql(column: str) -> str:
    """Mean of a two-decimal column rounded half to even at 2 places."""
    return f"(round_even(CAST(sum({cents_sql(column)}) AS DOUBLE) / count({column}), 0) / 100 + 0.0)"


MONTH_SQL = "CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)"

PAYMENT_SQL = """CASE WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash'
        WHEN payment_type = 3 THEN 'No Charge' WHEN payment_type = 4 THEN 'Dispute'
        ELSE 'Other' END"""


__all__ = [
    "TRIPS_CTE",
    "WINDOW_CTE",
    "WITH_WINDOW",
    "cents_sql",
    "sum_sql",
    "mean_sql",
    "MONTH_SQL",
    "PAYMENT_SQL",
]
