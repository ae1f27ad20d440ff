"""The streaming ingest equals the batch jobs over several micro-batches, a stop and a replay."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgraph.streaming import ingest as ingest_module
from fleetgraph.streaming import state
from fleetgraph.streaming.envelopes import (
    ENVELOPE_SCHEMA,
    EVENT_TYPES,
    LOAD_STATUS,
    TABLE_NAMES,
    TELEMETRY,
    body_values,
    classify,
    decode_envelopes,
    typed_events,
)
from fleetgraph.streaming.ingest import FleetIngest
from tests.compare import diff, rows_of_spark


def same(a, b):
    extra, missing = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.fixture(scope="module")
def landing(spark, sf_tiny):
    """The envelopes split into four files in arrival order, in a fresh folder."""
    raw = spark.read.parquet(f"{sf_tiny}/fleet_events.parquet")
    folder = tempfile.mkdtemp(prefix="landing-")
    ranked = raw.withColumn("part", F.ntile(4).over(Window.orderBy("enqueued_at", "event_id")))
    parts = sorted(r[0] for r in ranked.select("part").distinct().collect())
    for p in parts:
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{folder}/staging/{p}")
    return raw, folder, parts


def _land(spark, folder, part):
    df = spark.read.parquet(f"{folder}/staging/{part}")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/inbox")


def test_replayed_batch_is_not_counted_twice(spark, landing):
    raw, folder, parts = landing
    target = tempfile.mkdtemp(prefix="ingest-")
    ingest = FleetIngest(spark, f"{folder}/unused", target)
    first = spark.read.parquet(f"{folder}/staging/{parts[0]}")
    second = spark.read.parquet(f"{folder}/staging/{parts[1]}")
    ingest._process_batch(first, 0)
    ingest._run_attempt(second, 1, "acrashed", commit=False)   # stopped before its commit
    ingest._process_batch(second, 1)
    ingest._process_batch(second, 1)                            # a replay after the commit
    both = first.unionByName(second)
    assert ingest.ledger().count() == both.select("event_id").distinct().count()
    for et in EVENT_TYPES:
        same(typed_events(both, et), ingest.typed(et))
    same(state.load_status(typed_events(both, LOAD_STATUS)), ingest.load_status())


def test_late_redelivery_in_a_later_batch_is_dropped(spark):
    # Envelopes made up for the test: the same event delivered again a day later.
    target = tempfile.mkdtemp(prefix="ingest-")
    ingest = FleetIngest(spark, "unused", target)
    schema = ("event_id string, event_type string, event_time string, source string, partition_key string, "
              "enqueued_at string, body string")
    body = '{"load_id":"L1","new_status":"assigned","estimated_arrival":"2026-01-03T22:45:00Z"}'
    b0 = spark.createDataFrame([("e1", "LoadStatusEvent", "2026-01-01 00:00:00", "s", "L1", "2026-01-01 00:00:01", body)], schema).selectExpr(
        "event_id", "event_type", "cast(event_time as timestamp) event_time", "source", "partition_key",
        "cast(enqueued_at as timestamp) enqueued_at", "body")
    b1 = b0.withColumn("enqueued_at", F.col("enqueued_at") + F.expr("INTERVAL 1 DAY"))
    ingest._process_batch(b0, 0)
    ingest._process_batch(b1, 1)
    assert ingest.typed(LOAD_STATUS).count() == 1
    assert ingest.redeliveries().agg(F.sum("copies")).first()[0] == 1
    status = ingest.load_status().first()
    assert status["events"] == 1 and status["current_status"] == "assigned"

    # An earlier copy that lands last sets the arrival time; without fault events there are no faults.
    ingest._process_batch(b0.withColumn("enqueued_at", F.col("enqueued_at") - F.expr("INTERVAL 1 SECOND")), 2)
    same(b0.select(F.col("event_time").alias("enqueued_at")), ingest.typed(LOAD_STATUS).select("enqueued_at"))
    assert ingest.active_faults().count() == 0


def test_one_decode_gives_every_typed_table_and_the_reasons(spark):
    # Bodies made up for the test, several of them malformed on purpose.
    bodies = ['{"truck_id":"K1","spn":12,"fmi":3}', '{"truck_id":"K1","spn":12.0,"fmi":3.5}', '{"truck_id":"K1","spn":"12"}',
              ' {"truck_id":"K1","spn":123456789012345678901} ', '{"truck_id":7,"driver_id":"D","load_id":"L","heading_degrees":1e2}',
              '{"truck_id":null,"load_id":null}', '{"truck_id":"K1"', '{"truck_id":"K1"} x', '[{"truck_id":"K1"}]', "null", "", None,
              '{"driver_id":"D","load_id":"L","estimated_arrival":"2026-01-03T22:45:00Z","latitude":"north","truck_id":"K"}']
    kinds = [*EVENT_TYPES, " telemetryevent ", "Ping"]
    rows = [(f"{k}-{i}", k, "2026-01-01 00:00:00", "s", "p", "2026-01-01 00:00:01", b) for k in kinds for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, ENVELOPE_SCHEMA.replace("timestamp", "string")).selectExpr(
        "event_id", "event_type", "cast(event_time as timestamp) event_time", "source", "partition_key",
        "cast(enqueued_at as timestamp) enqueued_at", "body")
    decoded = decode_envelopes(raw)
    for et in EVENT_TYPES:
        same(typed_events(raw, et), decoded.where(F.col("kind") == TABLE_NAMES[et]).select(
            "event_id", "event_time", "enqueued_at", "source", *body_values(et)))
    same(classify(raw).where("outcome = 'rejected'").drop("outcome"), decoded.where("kind = 'quarantine'"))


def test_many_repeated_ids_are_folded_without_a_broadcast(spark, landing, monkeypatch):
    raw, folder, parts = landing
    monkeypatch.setattr(ingest_module, "MOST_BROADCAST", 0)
    ingest = FleetIngest(spark, f"{folder}/unused", tempfile.mkdtemp(prefix="ingest-"))
    ingest._process_batch(raw, 0)
    ingest._process_batch(raw, 1)
    same(typed_events(raw, TELEMETRY), ingest.typed(TELEMETRY))
    copies = 2 * raw.count() - raw.select("event_id").distinct().count()
    assert ingest.redeliveries().agg(F.sum("copies")).first()[0] == copies
