"""Trip legs against a plain walk over each customer's stays."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wayfarer.functions.geodesic import vincenty_miles_py
from wayfarer.operators import trips
from wayfarer.operators.trips import trip_legs, trip_summary

SCHEMA = ("HistoricalReservationID long, Year int, FacilityID int, StartDate date, EndDate date, "
          "FacilityLatitude double, FacilityLongitude double, CustomerZIP string, DistanceTraveled double")
CUSTOMERS = "HistoricalReservationID long, CustomerID long"


def test_legs(spark):
    # Reservations, dates and places are made up for the test.
    d = dt.date
    lines = [
        (1, 2014, 1, d(2014, 6, 1), d(2014, 6, 3), 44.0, -110.0, "80301", 1.0),
        (2, 2014, 2, d(2014, 6, 4), d(2014, 6, 7), 44.5, -111.0, "80301", 2.0),
        (3, 2014, 3, d(2014, 7, 20), d(2014, 7, 21), 45.0, -112.0, "80301", 3.0),
        (4, 2014, 3, d(2014, 7, 20), d(2014, 7, 25), 45.0, -112.0, "80301", None),
        (5, 2014, 3, d(2014, 7, 21), d(2014, 7, 22), 45.0, -112.0, "80301", 5.0),
    ]
    customers = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, None)], CUSTOMERS)
    once = trip_legs(spark.createDataFrame(lines, SCHEMA), customers)
    out = {r[0]: r for r in once.collect()}
    miles = vincenty_miles_py(44.0, -110.0, 44.5, -111.0)
    assert [(out[i].GapDays, out[i].Chained) for i in range(1, 6)] == [
        (None, False), (1, True), (43, False), (-1, True), (None, False)]
    assert out[2].MilesFromPrevious == out[2].LegMiles == pytest.approx(miles)
    assert out[1].LegMiles == 1.0 and out[3].LegMiles == 3.0 and out[4].LegMiles == 0.0
    # Repeated lines, and one re-exported in the next year's file, change no leg.
    again = lines + lines[:2] + [(9, *lines[0][1:])]
    more = trip_legs(spark.createDataFrame(again, SCHEMA), customers).where("HistoricalReservationID < 9")
    assert sorted(map(str, more.collect())) == sorted(map(str, out.values()))
    assert sum(r.Legs for r in trip_summary(once).collect()) == 5


def test_two_steps_order_like_one_walk(spark):
    rnd = random.Random(11)
    lines, owner = [], {}
    for i in range(400):
        start = dt.date(2014, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        owner[i] = rnd.choice([1, 2, 3, None])
        lines.append((i, 2014, rnd.randint(1, 5), start, start + dt.timedelta(days=rnd.randint(0, 4)),
                      40 + rnd.random(), -110 - rnd.random(), "80301", 1.0))
    want, last = {}, {}
    for r in sorted(lines, key=lambda r: (r[3], r[4], r[0])):
        end = last.get(owner[r[0]]) if owner[r[0]] else None
        want[r[0]] = (r[3] - end).days if end else None
        last[owner[r[0]]] = r[4]
    got = trip_legs(spark.createDataFrame(lines, SCHEMA), spark.createDataFrame(list(owner.items()), CUSTOMERS))
    assert {r[0]: r.GapDays for r in got.collect()} == want


@pytest.fixture(scope="module")
def many_stays():
    """Made-up stays: one customer has a third of them, some have no customer or no distance, and lines repeat."""
    rnd = random.Random(12)
    lines, owner = [], {}
    for i in range(600):
        start = dt.date(2014, 10, 1) + dt.timedelta(days=rnd.randint(0, 500))
        owner[i] = 1 if i % 3 == 0 else rnd.choice([*range(2, 60), None])
        lines.append((i, start.year + rnd.randint(0, 1), rnd.randint(1, 5), start, start + dt.timedelta(days=rnd.randint(-1, 6)),
                      40 + rnd.random(), -110 - rnd.random(), "80301", rnd.choice([None, *[100 * rnd.random()] * 9])))
    del owner[599]
    return lines, owner


def by_customer(lines, owner):
    groups = {}
    for r in sorted(lines, key=lambda r: (r[3], r[4], r[0])):
        who = owner.get(r[0])
        groups.setdefault(("nobody", r[0]) if who is None else who, []).append(r)
    return groups


def test_road_trips_equal_a_walk_over_each_customer(spark, many_stays):
    lines, owner = many_stays
    want = {}
    for who, own in by_customer(lines, owner).items():
        trip = []
        for r, following in zip(own, [*own[1:], None]):
            trip.append(r)
            if following is None or (following[3] - r[4]).days > 1:
                hops = [vincenty_miles_py(a[5], a[6], b[5], b[6]) for a, b in zip(trip, trip[1:])]
                home = [s[8] for s in trip]
                want[trip[0][0]] = (
                    who if isinstance(who, int) else None, min(s[3] for s in trip), max(s[4] for s in trip), len(trip),
                    len({s[2] for s in trip}), sum((s[4] - s[3]).days for s in trip),
                    None if home[0] is None or home[-1] is None else pytest.approx(home[0] + sum(hops) + home[-1]),
                    None if None in home else pytest.approx(2 * sum(home)))
                trip = []
    clean = spark.createDataFrame([*lines, *lines[:50]], SCHEMA).repartition(4)
    legs = trip_legs(clean, spark.createDataFrame(list(owner.items()), CUSTOMERS))
    got = {r[0]: tuple(r[1:]) for r in trips.road_trips(legs).collect()}
    assert got == want and max(t[3] for t in got.values()) > 10
    assert sum(t[3] for t in got.values()) == len(lines)
    assert trips.road_trips(legs.limit(0)).count() == 0


def test_returning_customers(spark, many_stays):
    lines, owner = many_stays
    seen = {}
    for who, own in by_customer(lines, owner).items():
        if isinstance(who, int):
            for r in own:
                seen.setdefault((own[0][3].year, r[3].year), []).append((who, r[8]))
    sizes = {a: len({who for who, _ in rows}) for (a, b), rows in seen.items() if a == b}
    want = {}
    for (first, year), rows in seen.items():
        miles = [m for _, m in rows if m is not None]
        n = len({who for who, _ in rows})
        want[first, year] = (n, pytest.approx(n / sizes[first]), pytest.approx(sum(miles) / len(miles)))
    clean = spark.createDataFrame([*lines, *lines[:50]], SCHEMA)
    got = trips.returning_customers(clean, spark.createDataFrame(list(owner.items()), CUSTOMERS)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(want) > 3


def test_facilities_visited_together(spark, many_stays):
    lines, owner = many_stays
    visitors = {}
    for r in lines:
        if owner.get(r[0]) is not None:
            visitors.setdefault(r[2], set()).add(owner[r[0]])
    want = {}
    for a in visitors:
        for b in visitors:
            if a < b and (both := visitors[a] & visitors[b]):
                want[a, b] = (len(both), len(visitors[a]), len(visitors[b]), len(both) / len(visitors[a] | visitors[b]))
    kept = spark.createDataFrame([*lines, *lines[:50]], SCHEMA)
    customers = spark.createDataFrame(list(owner.items()), CUSTOMERS)
    got = {(r[0], r[1]): tuple(r[2:]) for r in trips.facilities_visited_together(kept, customers).collect()}
    assert got == want and want
    assert trips.facilities_visited_together(kept.limit(0), customers).count() == 0


def test_nightly_occupancy(spark, many_stays):
    lines, _ = many_stays
    want = {}
    for r in lines:
        for day in range((r[4] - r[3]).days):
            stays, arrivals = want.get((r[2], r[3] + dt.timedelta(days=day)), (0, 0))
            want[r[2], r[3] + dt.timedelta(days=day)] = (stays + 1, arrivals + (day == 0))
    got = trips.nightly_occupancy(spark.createDataFrame([*lines, *lines[:50]], SCHEMA)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want
    assert sum(r[2] for r in got) == sum(max((r[4] - r[3]).days, 0) for r in lines)
