"""Restartable streaming ingest of raw event envelopes.

``readStream`` over the landing folder feeds ``foreachBatch``.  Each micro-batch:

1. finds the event ids that came more than once, in this batch or in the ledger of earlier ones
   (the ledger is partitioned by batch and event date, so only the dates present in the batch are
   read), and records them as redeliveries;
2. folds repeated deliveries to the first arrival of each event id and drops ids already recorded;
3. writes, in the same pass, the accepted envelopes as five typed tables and the rejected ones,
   with a reason, as a quarantine table, each to its own folder of ``arrivals``;
4. writes mergeable partials: per-truck hourly window aggregates, per-hour HyperLogLog
   sketches of truck ids, the latest fault per truck and code and the latest status per load;
5. appends the batch's first arrivals to the ledger and records the commit, last.

Every attempt at batch ``n`` writes its outputs to new folders ``batch_id=n/attempt=a`` and,
last, a one-row commit record.  Readers see only committed attempts.  Structured Streaming
replays a failed batch with the same offsets: a replay of a committed batch is skipped, and a
half-written attempt stays invisible while a fresh attempt redoes the batch.  Nothing is lost
or counted twice, and nothing written earlier is removed.  The stream's checkpoint records which batches
are done, so a stopped ingest resumes where it left off.  Late and out-of-order events are
never dropped; ordering by event time happens in the jobs that read these tables.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgraph.session import work_path
from fleetgraph.streaming import state as state_jobs
from fleetgraph.streaming import telemetry as telemetry_jobs
from fleetgraph.streaming.envelopes import (
    ENVELOPE_SCHEMA,
    EVENT_TYPES,
    FAULT,
    LOAD_STATUS,
    TABLE_NAMES,
    TELEMETRY,
    body_values,
    decode_envelopes,
    first_arrivals,
)

# One lock per target folder: two threads of one process never run the same ingest at once.
_RUN_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()

# Part of each ingest folder's name: a change to the tables' layout starts a new folder
# instead of resuming over tables written in the old layout.
LAYOUT_VERSION = "7"

# Up to so many repeated ids, their hashes go to every task; beyond, envelopes are shuffled to meet them.
MOST_BROADCAST = 1_000_000


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes as a stream from a landing folder, or from one Parquet file of envelopes."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(location) and store.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


class FleetIngest:
    """Streaming ingest from ``source`` into tables under ``target``.

    ``target`` holds ``checkpoint``, ``ledger``, ``redeliveries``, ``arrivals`` (with a folder for
    each typed table and the quarantine) and one folder per kind of partial.
    """

    def __init__(self, spark: SparkSession, source: str, target: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.target = target.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, **kwargs) -> "FleetIngest":
        """An ingest whose tables live in the session's shared folder, one per source path."""
        digest = hashlib.sha1(f"{LAYOUT_VERSION}:{source}".encode()).hexdigest()[:16]
        return cls(spark, source, work_path(spark, "fleet-ingest", digest), **kwargs)

    def path(self, *parts: str) -> str:
        return "/".join([self.target, *parts])

    # Running.

    def start(self, available_now: bool = True, processing_time: str | None = None):
        stream = envelope_stream(self.spark, self.source, self.max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self._process_batch)
                  .option("checkpointLocation", self.path("checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self) -> "FleetIngest":
        """Process everything available now and stop."""
        with _LOCKS_GUARD:
            lock = _RUN_LOCKS.setdefault(self.target, threading.Lock())
        with lock:
            q = self.start(available_now=True)
            q.awaitTermination()
        return self

    def _read(self, name: str) -> DataFrame | None:
        """Everything written to a table so far, committed or not; None before the first write."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _commits(self) -> DataFrame | None:
        """One row per committed batch: its id and the attempt that committed it."""
        c = self._read("commits")
        return None if c is None else c.select("batch_id", "attempt")

    def _visible(self, name: str, before: int | None = None) -> DataFrame | None:
        """A table's rows from committed attempts only (optionally of batches before ``before``)."""
        df, commits = self._read(name), self._commits()
        if df is None or commits is None:
            return None
        if before is not None:
            df, commits = df.where(F.col("batch_id") < before), commits.where(F.col("batch_id") < before)
        return df.join(commits, ["batch_id", "attempt"], "left_semi")

    def _write(self, df: DataFrame, name: str, batch_id: int, attempt: str,
               partition_by: str | None = None) -> None:
        """Write one attempt's part of a table to its own new folder; nothing is replaced."""
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name, f"batch_id={batch_id}", f"attempt={attempt}"))

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        commits = self._commits()
        if commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty():
            return  # a replay of a batch that already committed
        self._run_attempt(batch, batch_id, "a" + uuid.uuid4().hex[:16])

    def _run_attempt(self, batch: DataFrame, batch_id: int, attempt: str, commit: bool = True) -> None:
        """Process one batch into folders of its own and, last, record the commit."""
        self._process(batch, batch_id, attempt)
        if commit:
            (self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
             .write.parquet(self.path("commits", f"batch_id={batch_id}", f"attempt={attempt}")))

    def _known(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Ids that earlier batches recorded on the event dates of this one; None for the first batch."""
        earlier = self._visible("ledger", before=batch_id)
        if earlier is None:
            return None
        # The distinct event dates of one batch: at most one per day the batch spans.
        dates = [r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()]
        in_dates = F.col("event_date").isin([d for d in dates if d is not None])
        if None in dates:
            in_dates = in_dates | F.col("event_date").isNull()
        return earlier.where(in_dates).select("event_id", F.lit(True).alias("known"))

    def _repeats(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Ids that arrived more than once, in this batch or before it, with the copies beyond the first."""
        arrived = batch.groupBy("event_id").agg(F.count("*").alias("arrivals"), F.min("enqueued_at").alias("enqueued_at"))
        known = self._known(batch, batch_id)
        arrived = arrived.withColumn("known", F.lit(False)) if known is None else arrived.join(
            known, "event_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
        copies = F.when(F.col("known"), F.col("arrivals")).otherwise(F.col("arrivals") - 1)
        return arrived.select("event_id", copies.alias("copies"), "enqueued_at", "known").where("copies > 0")

    @staticmethod
    def _new_arrivals(batch: DataFrame, repeats: DataFrame) -> DataFrame:
        """Each event id that no earlier batch brought, once, at its first arrival.

        Envelopes that came once pass straight through; only those that share a hash with a repeated
        id are gathered by id and folded.
        """
        hashes = repeats.select(F.xxhash64("event_id").alias("_hash"))
        if repeats.count() <= MOST_BROADCAST:
            hashes = F.broadcast(hashes)
        hashed = batch.withColumn("_hash", F.xxhash64("event_id"))
        once = hashed.join(hashes, "_hash", "left_anti").select(batch.columns)
        folded = first_arrivals(hashed.join(hashes, "_hash", "left_semi").select(batch.columns))
        return once.unionByName(folded.join(repeats.where("known"), "event_id", "left_anti"))

    def _process(self, batch: DataFrame, batch_id: int, attempt: str) -> None:
        def written(name: str) -> DataFrame:
            return self.spark.read.parquet(self.path(name, f"batch_id={batch_id}", f"attempt={attempt}"))

        self._write(self._repeats(batch, batch_id), "redeliveries", batch_id, attempt)
        decoded = decode_envelopes(self._new_arrivals(batch, written("redeliveries")))
        self._write(decoded, "arrivals", batch_id, attempt, partition_by="kind")

        arrivals = self.spark.read.schema(decoded.schema).parquet(
            self.path("arrivals", f"batch_id={batch_id}", f"attempt={attempt}"))
        readings = self._events_of(arrivals, TELEMETRY)
        self._write(state_jobs.fault_state(self._events_of(arrivals, FAULT)), "fault_partials", batch_id, attempt)
        self._write(state_jobs.load_state(self._events_of(arrivals, LOAD_STATUS)), "load_partials", batch_id, attempt)
        self._write(telemetry_jobs.window_partials(readings), "telemetry_window_partials", batch_id, attempt)
        self._write(telemetry_jobs.hourly_truck_sketches(readings), "truck_hour_sketches", batch_id, attempt)
        # Gathered by date first, so that not every task writes a file for every date; busy dates are split.
        ledger = arrivals.select("event_id", F.to_date("event_time").alias("event_date"), "source",
                                 "enqueued_at", "event_time", "event_type")
        self._write(ledger.hint("rebalance", "event_date"), "ledger", batch_id, attempt, partition_by="event_date")

    # Reading the results.

    def _table(self, name: str, schema: str | None = None) -> DataFrame:
        df = self._visible(name)
        if df is None:
            if schema is None:
                raise ValueError(f"nothing ingested yet into {name}")
            return self.spark.createDataFrame([], schema)
        return df.drop("batch_id", "attempt")

    @staticmethod
    def _events_of(arrivals: DataFrame, event_type: str) -> DataFrame:
        """The typed table of one event type."""
        return arrivals.where(F.col("kind") == TABLE_NAMES[event_type]).select(
            "event_id", "event_time", "enqueued_at", "source", *body_values(event_type))

    def _earliest(self, df: DataFrame) -> DataFrame:
        """Rows with the arrival time of their event's earliest copy, whichever batch brought it."""
        copies = self.redeliveries().groupBy("event_id").agg(F.min("enqueued_at").alias("copy_at"),
                                                             F.sum("copies").alias("redelivered"))
        return (df.join(copies, "event_id", "left")
                .withColumn("enqueued_at", F.least("enqueued_at", "copy_at")).drop("copy_at"))

    def typed(self, event_type: str) -> DataFrame:
        """Accepted events of one type, each event id once, at its earliest arrival."""
        table = self._events_of(self._table("arrivals"), event_type)
        return self._earliest(table).select(table.columns)

    def events(self, event_type: str) -> DataFrame:
        """Accepted events of one type without their arrival, which spares the join with redeliveries."""
        return self._events_of(self._table("arrivals"), event_type).drop("enqueued_at")

    def quarantine(self) -> DataFrame:
        return self._table("arrivals").where(F.col("kind") == "quarantine").select(
            "event_id", "event_type", "event_time", "source", "partition_key", "enqueued_at", "body", "canonical_type", "reason")

    def ledger(self) -> DataFrame:
        return self._table("ledger")

    def redeliveries(self) -> DataFrame:
        return self._table("redeliveries", "event_id string, copies bigint, enqueued_at timestamp").select(
            "event_id", "copies", "enqueued_at")

    def outcomes(self) -> DataFrame:
        """Distinct event ids per canonical type and outcome."""
        accepted = None
        for et in EVENT_TYPES:
            part = self.events(et).select(F.lit(et).alias("event_type"), F.lit("accepted").alias("outcome"))
            accepted = part if accepted is None else accepted.unionByName(part)
        rejected = self.quarantine().select(F.col("canonical_type").alias("event_type"),
                                            F.lit("rejected").alias("outcome"))
        return accepted.unionByName(rejected).groupBy("event_type", "outcome").agg(F.count("*").alias("events"))

    def telemetry_windows(self) -> DataFrame:
        """Hourly per-truck telemetry roll-up, merged from each batch's partial aggregates."""
        return telemetry_jobs.merge_window_partials(self._table("telemetry_window_partials"))

    def trucks_per_hour(self) -> DataFrame:
        """Estimated distinct trucks per hour, merged from each batch's HyperLogLog sketches."""
        return telemetry_jobs.trucks_per_hour_from_sketches(self._table("truck_hour_sketches"))

    def active_faults(self) -> DataFrame:
        """Faults whose latest event sets them, merged from each batch's latest events."""
        return state_jobs.active_from_state(state_jobs.merge_fault_state(self._table("fault_partials")))

    def load_status(self) -> DataFrame:
        """Current status of each load, merged from each batch's latest events."""
        return state_jobs.load_status_from_state(state_jobs.merge_load_state(self._table("load_partials")))

    def first_arrivals(self) -> DataFrame:
        """Every event id once, at its earliest arrival, with how many copies arrived."""
        return (self._earliest(self.ledger())
                .withColumn("copies", F.coalesce("redelivered", F.lit(0)) + 1).drop("redelivered"))
