"""Graph projection on small keyed tables: repeats, NULL and dangling references, snapshots."""

from __future__ import annotations

import tempfile

import pytest

from fleetgraph.ontology import Relationship
from fleetgraph.operators import traverse
from fleetgraph.sources.tables import Fleet

TERMINALS = "terminal_id string, name string"
TRUCKS = "truck_id string, truck_number string, home_terminal_id string"
TRIPS = "trip_id string, driver_id string, truck_id string"
DRIVERS = "driver_id string, employee_id string"


@pytest.fixture()
def g(spark):
    return Fleet.from_frames(
        spark,
        terminals=spark.createDataFrame([("A", "North Hub"), ("B", "North Hub"), ("C", "Empty")], TERMINALS),
        trucks=spark.createDataFrame([("T1", "U1", "A"), ("T1", "U1", "A"), ("T2", "U2", None),
                                      ("T3", "U3", "Z"), ("A", "U4", "B")], TRUCKS),
        trips=spark.createDataFrame([("P1", "D1", "T1"), ("P2", "D1", "T1"), ("P3", "D2", "T9"),
                                     ("P4", None, "T2"), ("P4", None, "T2")], TRIPS),
        drivers=spark.createDataFrame([("D1", "E1"), ("D2", "E2")], DRIVERS))


def test_one_hop_never_adds_rows(g, spark):
    trucks = g.trucks.select("truck_id", "home_terminal_id")
    hop = traverse.expand(trucks, "home_terminal_id", g.unique("terminals", "name"), "terminal_id")
    assert hop.count() <= trucks.count()
    semi = traverse.where_exists(trucks, trucks.home_terminal_id == g.terminals.terminal_id, g.terminals)
    anti = traverse.where_not_exists(trucks, trucks.home_terminal_id == g.terminals.terminal_id, g.terminals)
    assert semi.count() + anti.count() == trucks.count()


def test_relationship_keys():
    r = Relationship("x", "trips", "truck_id", "trucks")
    assert (r.source_key, r.target_key) == ("trip_id", "truck_id")
