"""Business questions on small fleets built here, checked against brute force."""

from __future__ import annotations

import itertools
import re
from datetime import datetime

import pytest

from fleetgraph.plans import questions as q
from fleetgraph.sources.tables import Fleet

LOADS = "load_id string, load_number string, required_endorsements string"
DRIVERS = "driver_id string, employee_id string, cdl_endorsements string"

CODE_TEXTS = [None, "[]", "['H']", '["H", "N"]', '["H","N"]', "['X']", "['N']", "['T']", "['H', 'T']",
              "['N', 'X']", "['H', 'N', 'T']"]


def codes(text):
    return [] if text is None else re.findall(r"""['"]([A-Za-z])['"]""", text)


def eligible(rule, need, have):
    if rule == "both_h":
        return "H" in need and "H" in have
    held = set(have) | ({"H", "N", "X"} if "X" in have else set())
    return all(c in held or (c == "X" and {"H", "N"} <= held) for c in need)


@pytest.mark.parametrize("rule", ["both_h", "all_required"])
def test_eligible_drivers_brute_force(spark, rule):
    loads = [(f"L{i}", f"LN{i}", t) for i, t in enumerate(CODE_TEXTS)] + [("L0", "LN0", None)]
    drivers = [(f"D{i}", f"E{i}", t) for i, t in enumerate(CODE_TEXTS * 2)] + [("D1", "E1", "[]")]
    # A made-up driver who holds every letter, in both cases.
    drivers.append(("D99", "E99", str([*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])))
    g = Fleet.from_frames(spark, loads=spark.createDataFrame(loads, LOADS),
                          drivers=spark.createDataFrame(drivers, DRIVERS))
    got = {r.load_id: r.eligible_drivers for r in q.eligible_drivers(g, rule).collect()}
    uniq_loads = dict((l, t) for l, _, t in loads)
    uniq_drivers = dict((d, t) for d, _, t in drivers)
    expected = {}
    for lid, lt in uniq_loads.items():
        need = codes(lt)
        if "H" in need or "X" in need:
            expected[lid] = sum(eligible(rule, need, codes(dt)) for dt in uniq_drivers.values())
    assert got == expected


TRIPS = ("trip_id string, load_id string, truck_id string, driver_id string, route_id string, status string, "
         "scheduled_departure timestamp, scheduled_arrival timestamp, actual_departure timestamp, "
         "actual_arrival timestamp, odometer_start bigint, odometer_end bigint")
LOADS_T = ("load_id string, load_number string, status string, pickup_window_end timestamp, "
           "delivery_window_end timestamp")


def ts(s):
    return datetime.fromisoformat(s)


def test_on_time_edges(spark):
    deadline = ts("2026-02-01 12:00:00")
    loads = [("L1", "N1", "delivered", deadline, deadline), ("L2", "N2", "delivered", deadline, deadline)]
    trips = [
        ("P1", "L1", "T", "D", "R", "completed", None, None, None, deadline, 0, 10),            # exactly on time
        ("P2", "L1", "T", "D", "R", "Completed ", None, None, None, ts("2026-02-01 12:00:01"), 0, 10),
        ("P3", "L2", "T", "D", "R", "in_progress", None, None, None, None, None, None),          # no arrival
        ("P4", "L2", "T", "D", "R", "completed", None, None, None, ts("2026-04-01 00:00:00"), 5, 4),  # next quarter
        ("P5", "L9", "T", "D", "R", "completed", None, None, None, ts("2026-01-01 00:00:00"), 0, 1),  # no load
    ]
    g = Fleet.from_frames(spark, loads=spark.createDataFrame(loads, LOADS_T),
                          trips=spark.createDataFrame(trips, TRIPS))
    from fleetgraph.plans import competency
    c = competency.on_time_counts(g).first()
    assert (c.total_delivered, c.on_time_count) == (4, 1)
    r = q.on_time_delivery_rate(g, "2026-03-31T23:59:59Z").first()
    assert (r.trips, r.on_time) == (2, 1) and r.on_time_pct == 50.0
    empty = q.on_time_delivery_rate(g, "2025-06-01T00:00:00Z").first()
    assert empty.trips == 0 and empty.on_time_pct is None


def test_late_loads_readings(spark):
    as_of = "2026-03-25T00:00:00Z"
    loads = [("L1", "N1", "assigned", ts("2026-03-01 00:00:00"), ts("2026-03-05 00:00:00")),
             ("L2", "N2", "in_transit", ts("2026-03-01 00:00:00"), ts("2026-03-05 00:00:00")),
             ("L3", "N3", " Cancelled", ts("2026-03-01 00:00:00"), ts("2026-03-05 00:00:00")),
             ("L4", "N4", "pending", ts("2026-04-01 00:00:00"), ts("2026-04-05 00:00:00"))]
    trips = [("P1", "L2", "T", "D", "R", "in_progress", None, ts("2026-03-02 00:00:00"),
              ts("2026-03-02 00:00:00"), None, None, None),
             ("P2", "L4", "T", "D", "R", "completed", None, ts("2026-03-02 00:00:00"),
              ts("2026-03-01 00:00:00"), ts("2026-03-03 00:00:00"), 1, 2)]
    g = Fleet.from_frames(spark, loads=spark.createDataFrame(loads, LOADS_T),
                          trips=spark.createDataFrame(trips, TRIPS))
    out = {r.load_id: (r.pickup_missed, r.delivery_missed, r.arrived_late) for r in q.late_loads(g, as_of).collect()}
    assert out == {"L1": (True, True, False), "L2": (False, True, False), "L4": (False, False, True)}


def test_cost_per_miles_never_multiplies(spark):
    trucks = spark.createDataFrame([("T1", "Acme", "available"), ("T1", "Acme", "available"), ("T2", None, "x")],
                                   "truck_id string, make string, status string")
    events = spark.createDataFrame([("M1", "T1", 100.0), ("M2", "T1", None), ("M2", "T1", None), ("M3", "T2", 5.0)],
                                   "maintenance_event_id string, truck_id string, cost_usd double")
    trips = [(f"P{i}", "L", "T1", "D", "R", "completed", None, None, None, None, 0, 5000) for i in range(3)]
    trips += [("PX", "L", "T1", "D", "R", "completed", None, None, None, None, 10, 5)]
    g = Fleet.from_frames(spark, trucks=trucks, maintenance_events=events, trips=spark.createDataFrame(trips, TRIPS))
    out = {r.make: (r.maintenance_cost, r.trip_miles, r.cost_per_10k_miles)
           for r in q.maintenance_cost_per_10k_miles(g).collect()}
    assert out["Acme"] == (100.0, 15000, pytest.approx(100.0 / 1.5))
    assert out[None] == (5.0, 0, None)


@pytest.mark.parametrize("rule", ["both_h", "all_required"])
def test_eligible_drivers_for_every_pair_of_code_sets(spark, rule):
    sets = [c for n in range(5) for c in itertools.combinations("HNTX", n)]
    loads = [(f"L{i}", f"N{i}", str(list(need))) for i, need in enumerate(sets)]
    drivers = [(f"D{i}-{j}", str(list(have))) for i, have in enumerate(sets) for j in range(i + 1)]
    g = Fleet.from_frames(spark, loads=spark.createDataFrame(loads, "load_id string, load_number string, required_endorsements string"),
                          drivers=spark.createDataFrame(drivers, "driver_id string, cdl_endorsements string"))
    found = {r.load_id: r.eligible_drivers for r in q.eligible_drivers(g, rule).collect()}
    assert found == {f"L{i}": sum(j + 1 for j, have in enumerate(sets) if eligible(rule, need, have))
                     for i, need in enumerate(sets) if {"H", "X"} & set(need)}
