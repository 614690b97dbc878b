"""Build small trip frames for tests."""

from __future__ import annotations

import datetime as dt

from fareline.schema import STORED_TRIP_SCHEMA, TRIP_COLUMN_NAMES


def ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


DEFAULTS = {
    "VendorID": 1,
    "passenger_count": 1.0,
    "trip_distance": 1.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1.0,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 10.8,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}


def trip_rows(spark, rows: list[dict], source_month: int | None = None):
    """A current-layout trip frame; each dict gives pickup (text) and any
    other columns; dropoff defaults to ten minutes after pickup."""
    out = []
    for r in rows:
        pickup = ts(r["pickup"])
        values = dict(DEFAULTS)
        values.update({k: v for k, v in r.items() if k not in ("pickup", "dropoff")})
        values["tpep_pickup_datetime"] = pickup
        values["tpep_dropoff_datetime"] = ts(r["dropoff"]) if "dropoff" in r else pickup + dt.timedelta(minutes=10)
        sm = r.get("source_month", source_month)
        if sm is None:
            sm = pickup.year * 100 + pickup.month
        values["source_month"] = sm
        out.append(tuple(values[c] for c in TRIP_COLUMN_NAMES) + (sm,))
    schema = STORED_TRIP_SCHEMA.fields[:19] + [STORED_TRIP_SCHEMA["source_month"]]
    from pyspark.sql import types as T

    return spark.createDataFrame(out, T.StructType([T.StructField(f.name, f.dataType, True) for f in schema]))
