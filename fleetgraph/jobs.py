"""Runnable jobs: each takes a Spark session and the folder holding the fleet's tables.

The folder holds one Parquet table per entity (``terminals.parquet``, ``trucks.parquet``, ...),
the raw event envelopes ``fleet_events.parquet`` and saved agent runs ``agent_runs.parquet``.
Parameters take their documented defaults; call the functions in ``fleetgraph.plans`` and
``fleetgraph.streaming`` directly for other values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetgraph.ontology import ENTITY_KEYS
from fleetgraph.operators import graph, traverse
from fleetgraph.plans import catalog, competency, evaluation, operations, questions, reports, run_files, trips
from fleetgraph.session import apply_defaults, work_path
from fleetgraph.sources import ingest
from fleetgraph.sources.tables import Fleet
from fleetgraph.streaming import duty as duty_jobs
from fleetgraph.streaming import monitor, state, telemetry
from fleetgraph.functions.columns import utc_instant
from fleetgraph.streaming.envelopes import (
    DUTY,
    EVENT_TYPES,
    FAULT,
    GEOFENCE,
    LOAD_STATUS,
    TELEMETRY,
)
from fleetgraph.streaming.ingest import FleetIngest

# Two cities joined by lanes in both directions, used when no pair is given.
DEFAULT_CITY_A = "Tastoville"
DEFAULT_CITY_B = "Morquinmont"


def _fleet(spark: SparkSession, base: str) -> Fleet:
    # Day, quarter and hour boundaries are UTC: the jobs set the session clock they rely on.
    apply_defaults(spark)
    return Fleet(spark, base)


def _runs(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/agent_runs.parquet")


# Competency queries.

def total_nodes(spark: SparkSession, base: str) -> DataFrame:
    return competency.total_nodes(_fleet(spark, base))


def trucks_by_terminal(spark: SparkSession, base: str) -> DataFrame:
    return competency.trucks_by_terminal(_fleet(spark, base))


def drivers_with_hos_logs(spark: SparkSession, base: str) -> DataFrame:
    return competency.drivers_with_hos_logs(_fleet(spark, base))


def trip_assignments(spark: SparkSession, base: str) -> DataFrame:
    return competency.trip_assignments(_fleet(spark, base))


def loads_by_industry(spark: SparkSession, base: str) -> DataFrame:
    return competency.loads_by_industry(_fleet(spark, base))


def trips_by_route(spark: SparkSession, base: str) -> DataFrame:
    return competency.trips_by_route(_fleet(spark, base))


def maintenance_spend_by_make(spark: SparkSession, base: str) -> DataFrame:
    return competency.maintenance_spend_by_make(_fleet(spark, base))


def hazmat_pairs(spark: SparkSession, base: str) -> DataFrame:
    return competency.hazmat_pairs(_fleet(spark, base))


def trucks_with_critical_tickets(spark: SparkSession, base: str) -> DataFrame:
    return competency.trucks_with_critical_tickets(_fleet(spark, base))


def on_time_counts(spark: SparkSession, base: str) -> DataFrame:
    return competency.on_time_counts(_fleet(spark, base))


def unmaintained_trucks(spark: SparkSession, base: str) -> DataFrame:
    return competency.unmaintained_trucks(_fleet(spark, base))


# Business questions.

def trucks_in_maintenance_count(spark: SparkSession, base: str) -> DataFrame:
    return questions.trucks_in_maintenance_count(_fleet(spark, base))


def drivers_cdl_expiring(spark: SparkSession, base: str) -> DataFrame:
    return questions.drivers_cdl_expiring(_fleet(spark, base))


def loads_delivered_count(spark: SparkSession, base: str) -> DataFrame:
    return questions.loads_delivered_count(_fleet(spark, base))


def trip_dispatch_roll_up(spark: SparkSession, base: str) -> DataFrame:
    return questions.trip_dispatch_roll_up(_fleet(spark, base))


def customers_with_in_transit_loads(spark: SparkSession, base: str) -> DataFrame:
    return questions.customers_with_in_transit_loads(_fleet(spark, base))


def trucks_per_home_terminal(spark: SparkSession, base: str) -> DataFrame:
    return questions.trucks_per_home_terminal(_fleet(spark, base))


def eligible_drivers(spark: SparkSession, base: str) -> DataFrame:
    return questions.eligible_drivers(_fleet(spark, base))


def trucks_with_recent_critical_tickets(spark: SparkSession, base: str) -> DataFrame:
    return questions.trucks_with_recent_critical_tickets(_fleet(spark, base))


def completed_trips_per_route(spark: SparkSession, base: str) -> DataFrame:
    return questions.completed_trips_per_route(_fleet(spark, base))


def drivers_between_cities(spark: SparkSession, base: str) -> DataFrame:
    return questions.drivers_between_cities(_fleet(spark, base), DEFAULT_CITY_A, DEFAULT_CITY_B)


def total_distance_per_driver(spark: SparkSession, base: str) -> DataFrame:
    return questions.total_distance_per_driver(_fleet(spark, base))


def trucks_without_maintenance(spark: SparkSession, base: str) -> DataFrame:
    return questions.trucks_without_maintenance(_fleet(spark, base))


def on_time_delivery_rate(spark: SparkSession, base: str) -> DataFrame:
    return questions.on_time_delivery_rate(_fleet(spark, base))


def fleet_mpg(spark: SparkSession, base: str) -> DataFrame:
    """Fuel from the ingest's exactly-once telemetry table."""
    g = _fleet(spark, base)
    fuel = telemetry.trip_fuel(_ingest(spark, base).events(TELEMETRY), g.trucks)
    return questions.fleet_mpg(g, fuel)


def maintenance_cost_per_10k_miles(spark: SparkSession, base: str) -> DataFrame:
    return questions.maintenance_cost_per_10k_miles(_fleet(spark, base))


def active_trucks(spark: SparkSession, base: str) -> DataFrame:
    return questions.active_trucks(_fleet(spark, base))


def late_loads(spark: SparkSession, base: str) -> DataFrame:
    return questions.late_loads(_fleet(spark, base))


def dispatch_readiness(spark: SparkSession, base: str) -> DataFrame:
    return questions.dispatch_readiness(_fleet(spark, base))


def on_time_rate_by_route(spark: SparkSession, base: str) -> DataFrame:
    return questions.on_time_rate_by_route(_fleet(spark, base))


def terminal_utilization(spark: SparkSession, base: str) -> DataFrame:
    return questions.terminal_utilization(_fleet(spark, base))


def driver_duty_state_as_of(spark: SparkSession, base: str) -> DataFrame:
    return questions.driver_duty_state_as_of(_fleet(spark, base))


# Running the fleet.

def loads_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return operations.loads_at_risk(_fleet(spark, base))


def eta_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return operations.eta_accuracy(_ingest(spark, base).events(LOAD_STATUS), _fleet(spark, base))


def fault_code_report(spark: SparkSession, base: str) -> DataFrame:
    codes = spark.read.parquet(f"{base.rstrip('/')}/fault_codes.parquet")
    return operations.fault_code_report(_ingest(spark, base).events(FAULT), codes)


def terminal_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return operations.terminal_occupancy(_ingest(spark, base).events(GEOFENCE), _fleet(spark, base).terminals)


def fuel_anomalies(spark: SparkSession, base: str) -> DataFrame:
    g = _fleet(spark, base)
    return operations.fuel_anomalies(g.fuel_readings, g.trucks)


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    return trips.double_bookings(_fleet(spark, base))


def empty_miles(spark: SparkSession, base: str) -> DataFrame:
    return trips.empty_miles(_fleet(spark, base))


def route_plan_accuracy(spark: SparkSession, base: str) -> DataFrame:
    g = _fleet(spark, base)
    return trips.route_plan_accuracy(g, g.fuel_readings)


# Loading and views.

def load_fleet_tables(spark: SparkSession, base: str) -> DataFrame:
    """Drop, recreate and fill every typed entity table in the ``fleet`` database."""
    g = _fleet(spark, base)
    tables = {name: g.table(name) for name in ENTITY_KEYS}
    return ingest.load_fleet_tables(spark, tables, "fleet", work_path(spark, "warehouse", "fleet.db"))


def register_fleet_views(spark: SparkSession, base: str) -> DataFrame:
    """Open every entity table to ad hoc SQL under its own name."""
    g = _fleet(spark, base)
    return ingest.register_views(spark, {name: ingest.typed_entity(g.table(name), name) for name in ENTITY_KEYS})


# Graph projection.

def graph_nodes(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_nodes(_fleet(spark, base), "trucks")


def graph_edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_edges(_fleet(spark, base), "trip_truck")


def junction_edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.junction_edges(_fleet(spark, base), "trips", "driver_id", "drivers", "truck_id", "trucks")


def graph_paths(spark: SparkSession, base: str) -> DataFrame:
    """Customers and the drivers assigned to their loads, with the number of trips that link them."""
    return traverse.expand_path(_fleet(spark, base), "shippers",
                                [("load_customer", False), ("trip_load", False), ("trip_driver", True)])


def all_nodes(spark: SparkSession, base: str) -> DataFrame:
    return graph.all_nodes(_fleet(spark, base))


def check_graph(spark: SparkSession, base: str) -> DataFrame:
    return graph.check_graph(_fleet(spark, base))


def snapshot_graph(spark: SparkSession, base: str) -> DataFrame:
    """Materialise nodes and edges as the fleet's current snapshot, in place of the one before."""
    digest = hashlib.sha1(base.encode()).hexdigest()[:16]
    return graph.snapshot_graph(_fleet(spark, base), work_path(spark, f"graph-{digest}"))


def competency_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the eleven competency queries and report each one's status, rows and columns."""
    return reports.competency_report(_fleet(spark, base), work_path(spark, "competency-reports"))


def truck_telemetry_series(spark: SparkSession, base: str) -> DataFrame:
    g = _fleet(spark, base)
    readings = _ingest(spark, base).events(TELEMETRY)
    return graph.bind_timeseries(g, "trucks", readings, "truck_id", "event_time",
                                 ["latitude", "longitude", "speed_mph", "fuel_pct", "odometer_miles"])


# Evaluation.

def agent_responses(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.agent_responses(_runs(spark, base))


def normalized_answers(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.normalized_answers(_runs(spark, base))


def signal_matches(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.signal_matches(_runs(spark, base))


def answer_numbers(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.answer_numbers(_runs(spark, base))


def numeric_matches(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.numeric_matches(_runs(spark, base))


def response_scores(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.response_scores(_runs(spark, base))


def agent_comparison(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.agent_comparison(_runs(spark, base))


def shared_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.shared_scorecard(_runs(spark, base))


def agent_significance(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.agent_significance(_runs(spark, base))


def structure_scores(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.score_structure(_fleet(spark, base).response_details, _runs(spark, base))


def scenario_bank_rows(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.scenario_bank_rows(_runs(spark, base))


def accuracy_summary(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.accuracy_summary(_runs(spark, base))


def run_audit(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.run_audit(_runs(spark, base))


def score_agent_runs(spark: SparkSession, base: str) -> DataFrame:
    """Audit, fingerprint and score every run; store scores, comparisons and totals."""
    return evaluation.score_agent_runs(_runs(spark, base), work_path(spark, "scoring"))


def scenario_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.scenario_fingerprints(_runs(spark, base))


def scenario_lock_check(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.scenario_lock_check(_runs(spark, base))


def _files(spark: SparkSession, base: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/text_files.parquet")


def score_run_files(spark: SparkSession, base: str) -> DataFrame:
    """Score the runs saved as text files; store scores, banks and findings."""
    return run_files.score_run_files(_files(spark, base), work_path(spark, "scoring"))


def score_supplied_banks(spark: SparkSession, base: str) -> DataFrame:
    """Score every run against the banks supplied as files; store scores, hashes and overrides."""
    return run_files.score_supplied_banks(_runs(spark, base), _files(spark, base), work_path(spark, "scoring"))


def score_regressions(spark: SparkSession, base: str) -> DataFrame:
    return run_files.score_regressions(_files(spark, base))


# Events.  Jobs marked "from the stream" first bring the restartable ingest up to date (a
# resumed ingest with nothing new finishes at once) and then read its exactly-once tables.

def _ingest(spark: SparkSession, base: str) -> FleetIngest:
    apply_defaults(spark)
    return FleetIngest.for_source(spark, f"{base.rstrip('/')}/fleet_events.parquet").run()


def ingest_fleet_events(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: distinct event ids per type and outcome."""
    return _ingest(spark, base).outcomes()


def decode_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: typed telemetry."""
    return _ingest(spark, base).typed(TELEMETRY).drop("source")


def decode_engine_faults(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base).events(FAULT).drop("source")


def decode_geofence_events(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base).events(GEOFENCE).drop("source")


def decode_duty_changes(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base).events(DUTY).drop("source")


def decode_load_status_events(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base).events(LOAD_STATUS).drop("source")


def event_range_violations(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: values outside their declared range or enumeration."""
    ingest = _ingest(spark, base)
    return monitor.violations_of_typed({et: ingest.events(et) for et in EVENT_TYPES})


def telemetry_windows(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: merged from the partial aggregates each micro-batch wrote."""
    return _ingest(spark, base).telemetry_windows()


def trip_fuel(spark: SparkSession, base: str) -> DataFrame:
    """From the ingest's exactly-once telemetry table."""
    g = _fleet(spark, base)
    return telemetry.trip_fuel(_ingest(spark, base).events(TELEMETRY), g.trucks)


def active_faults(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: the current-faults table the ingest keeps."""
    return _ingest(spark, base).active_faults()


def geofence_crossings(spark: SparkSession, base: str) -> DataFrame:
    readings = _ingest(spark, base).events(TELEMETRY)
    return telemetry.geofence_crossings(readings, _fleet(spark, base).terminals)


def duty_intervals(spark: SparkSession, base: str) -> DataFrame:
    return duty_jobs.duty_intervals(_ingest(spark, base).events(DUTY))


def hos_clocks(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: hours-of-service clocks at the default instant."""
    intervals = duty_jobs.duty_intervals(_ingest(spark, base).events(DUTY))
    return duty_jobs.hos_clocks(intervals, utc_instant(questions.DEFAULT_AS_OF))


def load_status(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: the current-status table the ingest keeps."""
    return _ingest(spark, base).load_status()


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: the ingest's ledger of first arrivals and its redelivery counts."""
    return monitor.delivery_report(_ingest(spark, base).first_arrivals())


def trucks_reporting_per_hour_approx(spark: SparkSession, base: str) -> DataFrame:
    """From the stream: merged from the HyperLogLog sketches each micro-batch wrote."""
    return _ingest(spark, base).trucks_per_hour()


# Schema catalog.

def _catalog(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Fields and entities of every version of every schema document in ``text_files``."""
    files = _files(spark, base).where("kind = 'schema'")
    parsed = catalog.parse_documents(files.selectExpr("file_name AS doc_id", "content AS text"))
    return catalog.extract_spec_fields(parsed), catalog.spec_entities(parsed)


def extract_spec_fields(spark: SparkSession, base: str) -> DataFrame:
    return _catalog(spark, base)[0]


def normalize_types(spark: SparkSession, base: str) -> DataFrame:
    return catalog.normalize_types(_catalog(spark, base)[0])


def derive_entities(spark: SparkSession, base: str) -> DataFrame:
    return catalog.derive_entities(*_catalog(spark, base), prefix="fleet")


def derive_relationships(spark: SparkSession, base: str) -> DataFrame:
    fields, entities = _catalog(spark, base)
    return catalog.derive_relationships(fields, entities, catalog.derive_entities(fields, entities, prefix="fleet"))


def audit_catalog(spark: SparkSession, base: str) -> DataFrame:
    fields, entities = _catalog(spark, base)
    derived = catalog.derive_entities(fields, entities, prefix="fleet")
    return catalog.audit_catalog(fields, entities, derived, catalog.derive_relationships(fields, entities, derived))


def summarize_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.summarize_catalog(*_catalog(spark, base))


def schema_changes(spark: SparkSession, base: str) -> DataFrame:
    """Fields added, removed or declared differently between versions of each schema document."""
    return catalog.schema_changes(_files(spark, base).where("kind = 'schema'"), extract_spec_fields(spark, base))
