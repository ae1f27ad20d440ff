"""Event jobs on envelopes written here (made up for the tests): faults, fuel, geofences, validation."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from fleetgraph.streaming import state, telemetry
from fleetgraph.streaming.envelopes import ENVELOPE_SCHEMA, FAULT, TELEMETRY, typed_events

T0 = datetime(2026, 2, 1, 8, 0, 0)


def envelope(i, etype, body, minutes, late_minutes=0, source="unit"):
    t = T0 + timedelta(minutes=minutes)
    return (f"e{i:03d}", etype, t, source, None, t + timedelta(minutes=late_minutes, seconds=1),
            None if body is None else json.dumps(body))


def df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def fault(action, spn=100, fmi=1, truck="K1", count=1):
    return {"truck_id": truck, "spn": spn, "fmi": fmi, "fault_description": "x", "severity": "warning",
            "occurrence_count": count, "action": action}


def test_fault_set_cleared_set_again_out_of_order(spark):
    rows = [envelope(3, "EngineFaultEvent", fault("set", count=3), 30),          # last: set again
            envelope(1, "EngineFaultEvent", fault("set", count=1), 0),
            envelope(2, "EngineFaultEvent", fault("cleared", count=2), 10, late_minutes=600),
            envelope(4, "EngineFaultEvent", fault("set", spn=200), 0),
            envelope(5, "EngineFaultEvent", fault("Cleared ", spn=200), 5),
            envelope(6, "enginefaultevent", fault("set", spn=300), 0),
            envelope(6, "enginefaultevent", fault("set", spn=300), 0, late_minutes=60)]
    active = {(r.spn, r.fmi): r for r in state.active_faults(typed_events(df(spark, rows), FAULT)).collect()}
    assert set(active) == {(100, 1), (300, 1)}
    assert active[(100, 1)].occurrence_count == 3 and active[(100, 1)].set_at == T0 + timedelta(minutes=30)


def tel(truck, trip, fuel, lat=35.0, lon=-97.0):
    return {"truck_id": truck, "trip_id": trip, "fuel_pct": fuel, "latitude": lat, "longitude": lon,
            "speed_mph": 50.0, "odometer_miles": 1000}


def test_fuel_falls_count_and_refuelling_does_not(spark):
    levels = [80.0, 75.0, 70.0, 95.0, 90.0, 120.0, None]
    rows = [envelope(i, "TelemetryEvent", tel("K1", "P1", v), i * 600) for i, v in enumerate(levels)]
    rows.append(envelope(50, "TelemetryEvent", tel("K1", "P1", 60.0), 2 * 24 * 60))   # two days later
    trucks = spark.createDataFrame([("K1", 200.0), ("K1", 200.0)], "truck_id string, fuel_capacity_gallons double")
    out = telemetry.trip_fuel(typed_events(df(spark, rows), TELEMETRY), trucks).first()
    # 80 -> 75 -> 70 (10), refuel to 95, -> 90 (5), then 60 two days later (30); out-of-range and NULL skipped.
    assert out.readings == 6
    assert abs(out.fuel_used_pct - 45.0) < 1e-9 and abs(out.gallons - 90.0) < 1e-9


def test_geofence_enter_and_exit(spark):
    terminals = spark.createDataFrame([("A", 35.0, -97.0), ("B", 35.0, -96.0)],
                                      "terminal_id string, latitude double, longitude double")
    path = [(35.1, -97.0), (35.001, -97.0), (35.0, -97.0), (35.0, -96.5), (35.0, -96.0), (35.0, -96.0)]
    rows = [envelope(i, "TelemetryEvent", tel("K1", "P1", 50.0, lat, lon), i) for i, (lat, lon) in enumerate(path)]
    rows.append(envelope(99, "TelemetryEvent", tel("K2", "P2", 50.0, 35.0, -97.0), 0))    # first reading: nothing
    got = sorted((r.event_id, r.terminal_id, r.crossing) for r in
                 telemetry.geofence_crossings(typed_events(df(spark, rows), TELEMETRY), terminals).collect())
    assert got == [("e001", "A", "enter"), ("e003", "A", "exit"), ("e004", "B", "enter")]
