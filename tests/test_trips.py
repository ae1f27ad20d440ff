"""Clashing bookings against every pair of trips; empty runs and fuel stops on hand-made trips."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from fleetgraph.plans import trips
from fleetgraph.sources.tables import Fleet

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
TRIP = ("trip_id string, truck_id string, trailer_id string, driver_id string, route_id string, status string, "
        "scheduled_departure timestamp, scheduled_arrival timestamp, actual_departure timestamp, actual_arrival timestamp")


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def test_double_bookings_equal_every_pair(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(240):
        start = rnd.randrange(0, 400, 6)
        ids = [rnd.choice([None, "a", "b", "c", "d"]) for _ in range(3)]
        late = rnd.choice([None, at(start + 3)])
        rows.append((f"t{i:03}", *ids, "r", rnd.choice(["completed", " Cancelled ", "scheduled"]),
                     at(start), at(start + rnd.choice([-6, 0, 6, 24, 90])), late, None))
    rows += rows[:10]
    expected = set()
    for x in rows:
        for y in rows:
            (s, e), (s2, e2) = ((r[8] or r[6], r[7]) for r in (x, y))
            if "Cancelled" in x[5] + y[5] or e <= s or e2 <= s2 or (s, x[0]) >= (s2, y[0]) or s2 >= e:
                continue
            for n, resource in enumerate(trips.RESOURCES, 1):
                if x[n] and x[n] == y[n]:
                    expected.add((resource, x[n], x[0], y[0], (min(e, e2) - s2).total_seconds() / 3600))
    got = trips.double_bookings(Fleet.from_frames(spark, trips=spark.createDataFrame(rows, TRIP))).drop("clash_start").collect()
    assert len(expected) > 100
    assert sorted(map(tuple, got)) == sorted(expected)


def test_empty_miles_between_deliveries_and_pickups(spark):
    terminals = spark.createDataFrame([("x", 0.0, 0.0), ("y", 0.0, 1.0)], "terminal_id string, latitude double, longitude double")
    routes = spark.createDataFrame([("xy", "x", "y", 70.0), ("yx", "y", "x", None), ("gone", "x", "nowhere", 5.0)],
                                   "route_id string, origin_terminal_id string, destination_terminal_id string, distance_miles double")
    driven = [("1", "k", "xy", 0), ("2", "k", "xy", 40), ("3", "k", "yx", 90), ("4", "k", "gone", 95), ("5", "m", "yx", 1)]
    rows = [(t, k, None, None, r, "completed", at(h), at(h + 5), at(h), at(h + 5)) for t, k, r, h in driven]
    g = Fleet.from_frames(spark, trips=spark.createDataFrame(rows, TRIP), routes=routes, terminals=terminals)
    got = {r.truck_id: r for r in trips.empty_miles(g).collect()}
    degree = 3958.8 * 3.141592653589793 / 180
    assert (got["k"].trips, got["k"].loaded_miles) == (3, 140.0) and abs(got["k"].empty_miles - degree) < 1e-6
    assert tuple(got["m"]) == ("m", 1, 0.0, 0.0, None)


def test_fuel_stops_skip_faulty_readings(spark):
    levels = {"a": [50.0, 40.0, 255.0, 60.0, None, 90.0], "b": [30.0], "c": [None, 255.0]}
    rows = [(f"{t}{i}", t, at(20 + i), v) for t, vs in levels.items() for i, v in enumerate(vs)]
    readings = spark.createDataFrame(rows[::-1] + rows[:2], "reading_id string, trip_id string, read_at timestamp, fuel_pct double")
    assert dict(map(tuple, trips.fuel_stops(readings).collect())) == {"a": 2, "b": 0}
