"""Duty periods and hours-of-service clocks on duty logs made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetgraph.functions.columns import utc_instant
from fleetgraph.streaming.duty import duty_intervals, hos_clocks

EVENTS = "driver_id string, event_id string, event_time timestamp, new_status string, trip_id string"


def ev(driver, i, ts, status):
    return (driver, f"{driver}{i:02d}", datetime.fromisoformat(ts), status, None)


def test_intervals_chain_and_stay_open(spark):
    rows = [ev("D", 2, "2026-03-01 10:00", "off_duty"), ev("D", 1, "2026-03-01 08:00", "driving"),
            ev("E", 1, "2026-03-02 00:00", "sleeper_berth")]
    out = {r.event_id: r for r in duty_intervals(spark.createDataFrame(rows, EVENTS)).collect()}
    assert out["D01"].end_time == datetime(2026, 3, 1, 10) and out["D01"].hours == 2.0
    assert out["D02"].end_time is None and out["D02"].hours is None
    assert out["E01"].end_time is None


def test_clocks(spark):
    rows = [
        ev("D", 1, "2026-03-01 00:00", "driving"),          # ends before the 8-day window
        ev("D", 2, "2026-03-01 06:00", "off_duty"),         # crosses the window edge: a restart
        ev("D", 3, "2026-03-08 10:00", "driving"),
        ev("D", 4, "2026-03-08 15:00", "on_duty_not_driving"),
        ev("D", 5, "2026-03-08 15:30", "driving"),
        ev("D", 6, "2026-03-08 19:30", "sleeper_berth"),    # 6 h ...
        ev("D", 7, "2026-03-09 01:30", "off_duty"),         # ... plus 4 h: exactly 10 h of rest
        ev("D", 8, "2026-03-09 05:30", "driving"),          # open: runs to as_of
        ev("E", 1, "2026-03-08 00:00", "driving"),
        ev("E", 2, "2026-03-08 02:00", "off_duty"),         # 46 h of rest still running
    ]
    periods = duty_intervals(spark.createDataFrame(rows, EVENTS))
    out = {r.driver_id: r for r in hos_clocks(periods, utc_instant("2026-03-10T00:00:00Z")).collect()}
    d = out["D"]
    assert d.current_status == "driving"
    assert d.shift_start == datetime(2026, 3, 9, 5, 30)
    assert d.driving_hours_used == pytest.approx(18.5)
    assert d.window_hours_used == pytest.approx(18.5)
    assert d.driving_since_break_hours == pytest.approx(18.5)
    assert d.cycle_hours_used == pytest.approx(28.0)
    assert d.breaches == ["driving_11h", "window_14h", "break_30m"]
    e = out["E"]
    assert (e.driving_hours_used, e.cycle_hours_used, e.shift_start, e.breaches) == (0.0, 0.0, None, [])
    assert e.cycle_hours_left == 70.0


def test_clock_ignores_events_after_as_of(spark):
    rows = [ev("D", 1, "2026-03-09 20:00", "driving"), ev("D", 2, "2026-03-10 05:00", "off_duty")]
    periods = duty_intervals(spark.createDataFrame(rows, EVENTS))
    d = hos_clocks(periods, utc_instant("2026-03-10T00:00:00Z")).where(F.col("driver_id") == "D").first()
    assert d.driving_hours_used == pytest.approx(4.0) and d.breaches == []


def test_adjacent_pauses_are_one_break_and_long_shifts_count_in_full(spark):
    rows = [ev("P", 1, "2026-03-09 10:00", "driving"), ev("P", 2, "2026-03-09 16:00", "on_duty_not_driving"),
            ev("P", 3, "2026-03-09 16:20", "off_duty"), ev("P", 4, "2026-03-09 16:40", "driving"),
            ev("L", 1, "2026-02-28 00:00", "on_duty_not_driving"), ev("L", 2, "2026-03-09 23:00", "driving")]
    periods = duty_intervals(spark.createDataFrame(rows, EVENTS))
    out = {r.driver_id: r for r in hos_clocks(periods, utc_instant("2026-03-10T00:00:00Z")).collect()}
    assert out["P"].driving_since_break_hours == pytest.approx(7 + 1 / 3)
    assert "break_30m" not in out["P"].breaches
    assert out["L"].shift_start == datetime(2026, 2, 28)
    assert out["L"].window_hours_used == pytest.approx(240)
    assert out["L"].cycle_hours_used == pytest.approx(192)
