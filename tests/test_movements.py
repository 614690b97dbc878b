"""Overlaps, sharing, percentiles and forecasts against plain Python on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from fareline.operators.percentiles import nearest_rank
from fareline.plans import movements
from tests.helpers import trip_rows, ts


def made_up(n: int = 400) -> list[dict]:
    """Trips bunched in time on few routes, with ties, repeated rows, fractions of a
    second, nights, and meters that ran backwards or for days."""
    rng = random.Random(21)
    rows = []
    for _ in range(n):
        day = rng.choice(["2019-01-01", "2019-03-31", "2020-02-29", "2023-12-31"])
        start = dt.datetime.fromisoformat(day) + dt.timedelta(seconds=rng.choice([rng.randint(0, 4000), rng.randint(80_000, 86_399)]))
        if rng.random() < 0.2:
            start += dt.timedelta(microseconds=rng.choice([1, 500_000, 999_999]))
        length = rng.choice([0, -60, 299, 300, 300.5, rng.randint(1, 9000), 86_399, 86_400, 200_000])
        rows.append(
            {
                "pickup": start.isoformat(" "),
                "dropoff": (start + dt.timedelta(seconds=length)).isoformat(" "),
                "PULocationID": rng.choice([1, 1, 2]),
                "DOLocationID": rng.choice([3, 4]),
                "total_amount": rng.choice([10.0, 10.01, 30.0, 30.03, 30.04, -5.0, 99.99]),
            }
        )
    return rows + [rows[0]] * 3 + [rows[5]] + [{**rows[7], "pickup": "2018-12-31 23:59:59"}, {**rows[7], "pickup": "2024-01-01 00:00:00"}]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return made_up()


@pytest.fixture(scope="module")
def trips(spark, rows):
    return trip_rows(spark, rows, source_month=201901).repartition(5)


def in_window(rows: list[dict]) -> list[tuple]:
    found = [(ts(r["pickup"]), ts(r["dropoff"]), r) for r in rows]
    return [f for f in found if dt.datetime(2019, 1, 1) <= f[0] < dt.datetime(2024, 1, 1)]


def test_peaks_equal_a_count_at_every_instant(trips, rows):
    rides = [(a, b) for a, b, _ in in_window(rows) if dt.timedelta(0) < b - a < dt.timedelta(days=1)]
    instants = {a for a, _ in rides} | {dt.datetime.combine(b.date(), dt.time()) for _, b in rides}
    expected = {}
    for at in sorted(i for i in instants if i < dt.datetime(2024, 1, 1)):
        n = sum(a <= at < b for a, b in rides)
        if n > expected.get(at.date(), (0,))[0]:
            expected[at.date()] = (n, at)
    found = {r["trip_date"]: (r["peak_trips"], r["peak_at"]) for r in movements.peak_trips_under_way(trips).collect()}
    assert found == expected and len(found) > 4


def most_pairs(times: list[dt.datetime]) -> int:
    """The largest number of pairs at most five minutes apart, by trying all partners."""
    if len(times) < 2:
        return 0
    first, *rest = times
    best = most_pairs(rest)
    for k, other in enumerate(rest[:4]):
        if other - first <= dt.timedelta(seconds=300):
            best = max(best, 1 + most_pairs(rest[:k] + rest[k + 1 :]))
    return best


def test_shared_trips_equal_a_search_for_the_most_pairs(spark):
    rng = random.Random(22)
    starts = ["2021-05-31 23:58:00", "2021-05-31 23:59:59", "2021-06-01 00:00:00", "2021-06-01 00:05:00", "2021-06-01 00:10:00.000001"]
    rows = [{"pickup": s, "PULocationID": 1, "DOLocationID": 1} for s in starts]
    for zone in range(2, 40):
        at = dt.datetime(2021, 7, 1, 0, 50)
        for _ in range(rng.randint(1, 9)):
            at += dt.timedelta(seconds=rng.choice([0, 1, 299, 300, 301, 3700]))
            rows.append({"pickup": at.isoformat(" "), "PULocationID": zone, "DOLocationID": 5, "tip_amount": rng.choice([0.0, 1.0])})
    distinct = {(r["pickup"], r["PULocationID"], r["DOLocationID"], r.get("tip_amount", 0.0)) for r in rows}
    groups = defaultdict(list)
    for pickup, *route, _ in sorted(distinct):
        groups[pickup[:7], *route].append(ts(pickup))
    expected = defaultdict(lambda: [0, 0, 0])
    for (month, *_), times in groups.items():
        near = [sum(abs(a - b) <= dt.timedelta(seconds=300) for b in times) > 1 for a in times]
        for i, n in enumerate((len(times), sum(near), most_pairs(times))):
            expected[month][i] += n
    found = movements.shareable_trips_monthly(trip_rows(spark, rows + rows[:30], source_month=202106)).collect()
    assert {r["month"].isoformat()[:7]: list(r)[1:] for r in found} == expected


def test_trips_are_dealt_out_before_repeated_rows_are_dropped(spark, capsys):
    # Else a task holds all rows of the files it reads.
    trips = trip_rows(spark, [{"pickup": "2021-06-01 00:00:00"}] * 3)
    movements.shareable_trips_monthly(trips).explain()
    below = capsys.readouterr().out.rpartition("REPARTITION_BY_COL")
    assert below[1] and "Aggregate" not in below[2]


def most_served(pickups: list[dt.datetime], dropoffs: list[dt.datetime], wait: dt.timedelta) -> int:
    """The largest one-to-one matching of pickups to dropoffs at most ``wait`` before, by augmenting paths."""
    taken: dict[int, int] = {}

    def find(i: int, seen: set[int]) -> bool:
        for j, d in enumerate(dropoffs):
            if j not in seen and dt.timedelta(0) <= pickups[i] - d <= wait:
                seen.add(j)
                if j not in taken or find(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(find(i, set()) for i in range(len(pickups)))


@pytest.mark.parametrize("wait_seconds", [1, 60, 900, 4000])
def test_served_pickups_equal_the_largest_matching(spark, wait_seconds):
    rng = random.Random(25)
    rows = []
    for _ in range(700):
        start = dt.datetime.fromisoformat(rng.choice(["2020-02-29 22:30:00", "2023-12-31 22:30:00", "2021-05-05"])) + dt.timedelta(seconds=rng.randint(0, 5399))
        end = start + dt.timedelta(seconds=rng.choice([-5, 0, 60, 899.5, 900, rng.randint(1, 4000)]), microseconds=rng.choice([0, 0, 1]))
        rows.append({"pickup": start.isoformat(" "), "dropoff": end.isoformat(" "), "PULocationID": rng.choice([1, 2, 2, 3]), "DOLocationID": rng.choice([1, 1, 2, 4])})
    # Exactly 15 minutes between dropoff and pickup, and a microsecond more.
    for zone, pickup in ((7, "2022-03-01 12:15:00"), (8, "2022-03-01 12:15:00.000001")):
        rows.append({"pickup": "2022-03-01 11:00:00", "dropoff": "2022-03-01 12:00:00", "PULocationID": 6, "DOLocationID": zone})
        rows.append({"pickup": pickup, "PULocationID": zone, "DOLocationID": 6})
    distinct = {(a, b, r["PULocationID"], r["DOLocationID"]) for a, b, r in in_window([{"dropoff": (ts(r["pickup"]) + dt.timedelta(minutes=10)).isoformat(" "), **r} for r in rows])}
    groups = defaultdict(lambda: ([], []))
    for a, b, origin, target in distinct:
        if b > a:
            groups[origin, dt.date(a.year, a.month, 1)][0].append(a)
            if b.year < 2024:
                groups[target, dt.date(b.year, b.month, 1)][1].append(b)
    expected = {}
    for key, (pickups, dropoffs) in groups.items():
        served = most_served(pickups, dropoffs, dt.timedelta(seconds=wait_seconds))
        expected[key] = (len(pickups), len(dropoffs), served, len(pickups) - served, len(dropoffs) - served)
    found = movements.empty_drives_monthly(trip_rows(spark, rows + rows[:20], source_month=202001), wait_seconds=wait_seconds).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    if wait_seconds == 900:
        assert expected[7, dt.date(2022, 3, 1)][2] == 1 and expected[8, dt.date(2022, 3, 1)][2] == 0


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_nearest_ranks_equal_sorted_values(spark, width):
    rng = random.Random(23)
    values = {key: [rng.choice([-9, -1, 0, 3, rng.randint(-50, 2000)]) for _ in range(n)] for key, n in enumerate([1, 2, 3, 10, 99, 100, 101])}
    counts = Counter((k, v) for k, found in values.items() for v in found)
    table = spark.createDataFrame([(k, v, n) for (k, v), n in counts.items()], "k int, v long, n long")
    percents = [1, 50, 90, 100]
    found = {r["k"]: tuple(r)[1:] for r in nearest_rank(table, ["k"], "v", percents, width).collect()}
    assert found == {k: (len(v), *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percents)) for k, v in values.items()}


def test_route_durations_and_charges_equal_sorted_trips(trips, rows):
    durations, charges = defaultdict(list), defaultdict(list)
    for a, b, r in in_window(rows):
        route = r["PULocationID"], r["DOLocationID"]
        charges[route].append(round(100 * r["total_amount"]))
        if b > a:
            for year in (a.year, None):
                durations[*route, year].append((b - a).total_seconds())
    expected = {k: (len(v), *(sorted(v)[math.ceil(len(v) * p) - 1] for p in (0.5, 0.9))) for k, v in durations.items()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in movements.zone_pair_duration_percentiles(trips).collect()}
    assert found == expected
    medians = {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in charges.items() if len(v) >= 10}
    outliers = Counter(
        (a, r["total_amount"], len(charges[route]), medians[route] / 100)
        for a, _, r in in_window(rows)
        if (route := (r["PULocationID"], r["DOLocationID"])) in medians and 0 < 3 * medians[route] < round(100 * r["total_amount"])
    )
    judged = movements.route_charge_outliers(trips).collect()
    assert Counter((r["tpep_pickup_datetime"], r["total_amount"], r["route_trips"], r["route_median"]) for r in judged) == outliers and outliers


def test_forecast_errors_equal_those_of_every_hour(spark):
    rng = random.Random(24)
    rows = [{"pickup": (dt.datetime(2019, 1, 1) + dt.timedelta(days=7 * rng.randint(0, 8), hours=rng.randint(0, 3))).isoformat(" "), "PULocationID": rng.choice([1, 2])} for _ in range(150)]
    rows += [{"pickup": "2023-12-31 23:30:00", "PULocationID": 2}, {"pickup": "2019-01-28 23:59:59", "PULocationID": 3}, {"pickup": "2023-12-28 10:00:00", "PULocationID": 4}]
    demand = Counter((r["PULocationID"], ts(r["pickup"]).replace(minute=0, second=0)) for r in rows)
    expected = {}
    for zone in (1, 2, 3, 4):
        errors, actual, hour = [], 0, dt.datetime(2019, 1, 29)
        while hour < dt.datetime(2024, 1, 1):
            errors.append(sum(demand[zone, hour - dt.timedelta(days=7 * k)] for k in (1, 2, 3, 4)) / 4 - demand[zone, hour])
            actual += demand[zone, hour]
            hour += dt.timedelta(hours=1)
        off = sum(map(abs, errors))
        expected[zone] = (actual, off, sum(errors), 100 * off / actual if actual else None)
    found = movements.demand_forecast_accuracy(trip_rows(spark, rows, source_month=201901)).collect()
    assert {r["PULocationID"]: tuple(r)[1:] for r in found} == expected
