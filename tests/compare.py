"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("terminals", "routes", "trucks", "trailers", "drivers", "shippers", "loads", "trips",
          "maintenance_events", "service_tickets", "fleet_events", "agent_runs", "fault_codes", "fuel_readings",
          "text_files")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    return ca - cb, cb - ca


# Jobs whose result is an estimate: relative tolerance on their last column, keyed by the rest.
APPROXIMATE = {"trucks_reporting_per_hour_approx": 0.05}


def matches(name: str, got: list[tuple], expected: list[tuple]) -> tuple[bool, object]:
    """Multiset equality, or for an estimating job, equal keys and values within tolerance."""
    if name in APPROXIMATE:
        tol = APPROXIMATE[name]
        a = {r[:-1]: r[-1] for r in got}
        b = {r[:-1]: r[-1] for r in expected}
        bad = [k for k in b if k not in a or abs(a[k] - b[k]) > tol * abs(b[k])]
        return set(a) == set(b) and not bad, bad[:3]
    extra, missing = diff(got, expected)
    return not extra and not missing, (list(extra)[:3], list(missing)[:3])
