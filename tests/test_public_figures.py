"""Price index, open data, file drift and revisions against plain Python on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fareline.plans import public_figures
from tests.helpers import trip_rows, ts


def test_fare_index_compares_the_same_routes(spark):
    trips = [
        {"pickup": "2019-03-01 10:00:00", "total_amount": 10.0},
        {"pickup": "2019-04-01 10:00:00", "total_amount": 20.0},
        {"pickup": "2019-04-01 10:00:00", "DOLocationID": 7, "total_amount": 100.0},
        {"pickup": "2020-01-05 10:00:00", "total_amount": 18.0},
        {"pickup": "2020-01-05 10:00:00", "total_amount": 18.0},
        # No trip on this route in 2019; the next two are no plausible prices.
        {"pickup": "2020-01-06 10:00:00", "DOLocationID": 8, "total_amount": 50.01},
        {"pickup": "2020-01-06 10:00:00", "total_amount": 0.0},
        {"pickup": "2020-01-06 10:00:00", "total_amount": 500.0},
        {"pickup": "2020-02-06 10:00:00", "DOLocationID": 8, "total_amount": 50.0},
    ]
    found = public_figures.like_for_like_fare_index(trip_rows(spark, trips)).collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, 1, 10.0, pytest.approx(100 * 10 / 15)),
        (2, 2, 60.0, pytest.approx(100 * 120 / 115)),
        (3, 2, 28.67, pytest.approx(120.0)),
        (1, 0, 50.0, None),
    ]


def test_released_groups_are_large_and_as_fine_as_possible(spark):
    rng = random.Random(31)
    zones = {1: "North", 2: "North", 3: "South", 264: "Unknown"}
    rows = [
        {
            "pickup": f"2021-0{rng.randint(1, 2)}-0{rng.choice([1, 1, 1, 2, 3])} 10:{rng.randint(0, 59):02}:00",
            "PULocationID": rng.choice([1, 1, 1, 2, 3, 999]),
            "DOLocationID": rng.choice([1, 1, 2, 3, 264]),
            "total_amount": rng.randint(-500, 9000) / 100,
        }
        for _ in range(500)
    ]
    left = [(ts(p).date(), o, d, a) for p, o, d, a in {tuple(r.values()) for r in rows}]
    keys = [
        lambda day, o, d: (1, day, o, d, zones.get(o), zones.get(d)),
        lambda day, o, d: (2, day.replace(day=1), o, d, zones.get(o), zones.get(d)),
        lambda day, o, d: (3, day.replace(day=1), None, None, zones.get(o), zones.get(d)),
    ]
    expected = {}
    for key in keys:
        sizes = Counter(key(*trip[:3]) for trip in left)
        expected |= {group: n for group, n in sizes.items() if n >= 10}
        left = [trip for trip in left if sizes[key(*trip[:3])] < 10]
    table = spark.createDataFrame(list(zones.items()), "LocationID int, Borough string")
    found = public_figures.open_data_release(trip_rows(spark, rows + rows[:50]), table).collect()
    assert {tuple(r)[:6]: r["trip_count"] for r in found} == expected and len(found) == len(expected)
    assert {group[0] for group in expected} == {1, 2, 3} and left
