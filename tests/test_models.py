"""Models against brute-force computations on collected small data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline.plans import analytics
from fareline.plans.reports import windowed
from fareline.sources.landing import LandingTables


@pytest.fixture(scope="module")
def trips(spark, data_root):
    import os

    return LandingTables(spark, os.path.join(data_root, "sf0.01")).trips()


def test_tip_model_reads_the_delivered_trips_once(spark, sf0001):
    # Choosing rows by a hash of all delivered columns takes gigabytes to plan,
    # so what follows must start from the written card trips.
    from fareline import jobs

    scores = jobs.tip_likelihood_model(spark, sf0001)
    assert all("/card-trips-" in path for path in scores.inputFiles())
    assert 0 < scores.where("in_training").count() < scores.count()


def test_approximate_answers_within_bounds(trips):
    exact = {
        r.month: r.n
        for r in windowed(trips)
        .groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "MM").alias("month"))
        .agg(F.countDistinct("PULocationID", "DOLocationID").alias("n"))
        .collect()
    }
    for r in analytics.approx_distinct_routes_monthly(trips).collect():
        assert abs(r.distinct_routes - exact[r.month]) <= 0.05 * exact[r.month]
    amounts = windowed(trips).select(
        F.trunc(F.to_date("tpep_pickup_datetime"), "MM").alias("month"), "total_amount"
    ).toPandas()
    for r in analytics.approx_fare_quantiles_monthly(trips).collect():
        values = np.sort(amounts[amounts.month == r.month].total_amount.to_numpy())
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            rank_hi = np.searchsorted(values, v, side="right")
            rank_lo = np.searchsorted(values, v, side="left") + 1
            assert rank_lo - 0.01 * n <= target <= rank_hi + 0.01 * n


def test_sampled_demand_estimates_total(trips):
    est = analytics.approx_zone_hour_demand(trips, fraction=0.1).agg(F.sum("estimated_trips")).first()[0]
    total = windowed(trips).count()
    assert abs(est - total) <= 0.05 * total
