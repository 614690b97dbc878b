"""Column expressions: exact rounding, time keys, labels, buckets, sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.functions import expressions as E


def test_half_even_division_matches_python(spark):
    pairs = [(n, d) for n in range(-25, 26) for d in (1, 2, 3, 4, 7, 10)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", E.half_even_div(F.col("n"), F.col("d")).alias("q")).collect()}
    for n, d in pairs:
        assert got[(n, d)] == round(n / d) if (2 * n) % d else True
        from fractions import Fraction

        assert got[(n, d)] == round(Fraction(n, d))


def test_exact_mean_and_sum_in_cents(spark):
    df = spark.createDataFrame([(1.01,), (1.02,), (-0.3,), (0.29,)], "x double")
    row = df.agg(F.sum(E.cents("x")).alias("s"), F.count("x").alias("n")).select(
        E.from_units(F.col("s")).alias("total"), E.exact_mean(F.col("s"), F.col("n")).alias("mean")
    ).first()
    assert row.total == 2.02
    # 202 cents / 4 = 50.5 -> half to even -> 50 cents
    assert row.mean == 0.5


def test_round_half_even_uses_scaled_value(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.125,), (-2.5,), (-0.004,)], "x double")
    rows = df.select(E.whole_miles("x").alias("w"), E.round_half_even("x", 2).alias("r")).collect()
    assert [r.w for r in rows] == [2.0, 4.0, 0.0, -2.0, 0.0]
    assert str(rows[4].w) == "0.0" and str(rows[4].r) == "0.0"
    assert rows[2].r == 0.12


def test_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (2, 3), (5, 0), (-1, 3)], "a long, b long")
    rows = df.select(E.ratio_half_even(F.col("a"), F.col("b"), 100, 2).alias("p")).collect()
    assert [r.p for r in rows] == [12.5, 3.12, 66.67, None, -33.33]


def test_time_keys_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2020-03-08 02:30:00.900' AS t, timestamp_ntz'2020-03-08 01:30:00' AS s"
        )
        row = df.select(
            E.hour_of_day("t").alias("h"),
            E.iso_weekday("t").alias("dow"),
            E.month_start("t").alias("m"),
            E.trip_date("t").alias("d"),
            E.yyyymm("t").alias("k"),
            E.whole_seconds("t").alias("w"),
            E.duration_micros("s", "t").alias("us"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == 2 and row.dow == 7 and row.k == 202003
    assert str(row.m) == "2020-03-01" and str(row.d) == "2020-03-08"
    assert str(row.w) == "2020-03-08 02:30:00"
    assert row.us == 3_600_900_000


def test_payment_labels_and_fare_buckets(spark):
    df = spark.createDataFrame(
        [(1.0, 4.99), (2.0, 5.0), (3.0, 14.99), (4.0, 15.0), (0.0, 49.99), (None, 100.0), (5.0, 499.0)],
        "p double, amount double",
    )
    rows = df.select(
        E.payment_method("p").alias("m"), E.fare_bucket("amount").alias("b"), E.fare_bucket_order("amount").alias("o")
    ).collect()
    assert [r.m for r in rows] == ["Credit Card", "Cash", "No Charge", "Dispute", "Other", "Other", "Other"]
    assert [r.b for r in rows] == ["0-5", "5-10", "10-15", "15-20", "30-50", "100+", "100+"]
    assert [r.o for r in rows] == [1, 2, 3, 4, 6, 8, 8]


def test_readable_size(spark):
    sizes = [0, 1023, 1024, 1536, 1048576, 5 * 1024**3 + 1, 3 * 1024**4]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r.s for r in df.select(E.readable_size("b").alias("s")).collect()]
    assert got == ["0.00 B", "1023.00 B", "1.00 KiB", "1.50 KiB", "1.00 MiB", "5.00 GiB", "3.00 TiB"]


def test_cents_tolerate_nan_and_overflow(spark):
    from fareline.operators.measures import exact_agg, mean_of, sum_of

    df = spark.createDataFrame([(1.0,), (float("nan"),), (1e30,), (2.01,)], "x double")
    row = exact_agg(df, [], [sum_of("s", "x"), mean_of("m", "x")]).first()
    assert (row.s, row.m) == (3.01, 1.5)
