"""Current state per key derived from events: active faults, load status, driver duty.

Each is a latest-by-``(event_time, event_id)`` reduction, an associative merge: the state of
a key after two batches is the later of the two batch states.  That is what lets the
streaming ingest keep these tables current one micro-batch at a time, and it is also why the
batch form is a plain ``max_by`` aggregate with a map-side stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.columns import enum_value
from fleetgraph.operators.traverse import latest_per_key

FAULT_KEY = ["truck_id", "spn", "fmi"]


def fault_state(faults: DataFrame) -> DataFrame:
    """Latest fault event per (truck, SPN, FMI), clears included."""
    f = (faults.where(F.col("spn").isNotNull() & F.col("fmi").isNotNull())
         .select(*FAULT_KEY, "event_time", "event_id", "fault_description", "severity",
                 "occurrence_count", "action"))
    return latest_per_key(f, FAULT_KEY, ["event_time", "event_id"])


def active_faults(faults: DataFrame) -> DataFrame:
    """Faults whose latest event is a ``set``, with that event's details."""
    return (fault_state(faults).where(enum_value("action") == "set")
            .select(*FAULT_KEY, "fault_description", "severity", "occurrence_count",
                    F.col("event_time").alias("set_at")))


def load_status(load_events: DataFrame) -> DataFrame:
    """Current status, its time, the latest arrival estimate and event count per load."""
    return load_status_from_state(load_state(load_events))


# Mergeable state: the latest row per key, kept with its ordering columns, so the state after
# two batches is the later of the two batch states, whatever order the events arrived in.

def merge_fault_state(partials: DataFrame) -> DataFrame:
    return latest_per_key(partials, FAULT_KEY, ["event_time", "event_id"])


def active_from_state(fault_latest: DataFrame) -> DataFrame:
    """Current faults from the latest-per-key state; clears remove their key."""
    return (fault_latest.where(enum_value("action") == "set")
            .select(*FAULT_KEY, "fault_description", "severity", "occurrence_count",
                    F.col("event_time").alias("set_at")))


def load_state(load_events: DataFrame) -> DataFrame:
    """Per load: latest status event, latest event carrying an arrival estimate, event count."""
    order = F.struct("event_time", "event_id")
    eta_order = F.when(F.col("estimated_arrival").isNotNull(), order)
    return (load_events.groupBy("load_id")
            .agg(F.max_by(F.struct("new_status", "event_time", "event_id"), order).alias("cur"),
                 F.max_by(F.struct("estimated_arrival", "event_time", "event_id"), eta_order).alias("eta"),
                 F.count_distinct("event_id").alias("events")))


def merge_load_state(partials: DataFrame) -> DataFrame:
    cur_order = F.struct(F.col("cur.event_time"), F.col("cur.event_id"))
    eta_order = F.when(F.col("eta.estimated_arrival").isNotNull(),
                       F.struct(F.col("eta.event_time"), F.col("eta.event_id")))
    return (partials.groupBy("load_id")
            .agg(F.max_by("cur", cur_order).alias("cur"), F.max_by("eta", eta_order).alias("eta"),
                 F.sum("events").alias("events")))


def load_status_from_state(state: DataFrame) -> DataFrame:
    return state.select("load_id", F.col("cur.new_status").alias("current_status"),
                        F.col("cur.event_time").alias("status_since"),
                        F.col("eta.estimated_arrival").alias("latest_eta"),
                        F.col("events").cast("bigint").alias("events"))
