"""The eleven graph competency queries.

Each answers one pattern question over the fleet graph.  Entity tables may hold exact repeated
rows, so counts are of distinct keys and dimension sides are reduced to one row per key before
a join.  Limited results are top-k over a total order (``TakeOrderedAndProject``), never an
arbitrary ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.columns import has_letter, is_enum
from fleetgraph.operators.graph import all_nodes
from fleetgraph.sources.tables import Fleet
from fleetgraph.streaming.envelopes import DUTY, typed_events


def total_nodes(g: Fleet) -> DataFrame:
    """Number of nodes over all ten labels; a node is a distinct key within its label."""
    return all_nodes(g).agg(F.count("*").alias("total_nodes"))


def trucks_by_terminal(g: Fleet) -> DataFrame:
    """Distinct trucks per home-terminal name, largest first; terminals sharing a name merge."""
    trucks = g.trucks.select("truck_id", "home_terminal_id").where(F.col("home_terminal_id").isNotNull())
    terminals = g.terminals.select(F.col("terminal_id").alias("home_terminal_id"),
                                   F.col("name").alias("terminal_name"))
    return (trucks.join(terminals, "home_terminal_id")
            .groupBy("terminal_name")
            .agg(F.count_distinct("truck_id").alias("truck_count"))
            .orderBy(F.desc("truck_count"), F.asc("terminal_name")))


def duty_log_drivers(g: Fleet) -> DataFrame:
    """Distinct driver ids that sent at least one hours-of-service duty change."""
    return (typed_events(g.fleet_events, DUTY, deduplicate=False)
            .select("driver_id").distinct())


def drivers_with_hos_logs(g: Fleet, limit: int = 20) -> DataFrame:
    """Up to ``limit`` distinct drivers (name and employee id) having a duty log."""
    cols = ["first_name", "last_name", "employee_id"]
    return (g.drivers.select("driver_id", *cols)
            .join(duty_log_drivers(g), "driver_id", "left_semi")
            .select(*cols).distinct()
            .orderBy(*cols).limit(limit))


def trip_assignments(g: Fleet, limit: int = 25) -> DataFrame:
    """Up to ``limit`` trips with driver employee id, truck number and route name."""
    trips = g.unique("trips", "trip_number", "driver_id", "truck_id", "route_id")
    drivers = g.unique("drivers", "employee_id")
    trucks = g.unique("trucks", "truck_number")
    routes = g.unique("routes", "route_name")
    out = (trips.join(drivers, "driver_id").join(trucks, "truck_id").join(routes, "route_id")
           .select("trip_number", F.col("employee_id").alias("driver"),
                   F.col("truck_number").alias("truck"), F.col("route_name").alias("route")))
    return out.orderBy("trip_number", "driver", "truck", "route").limit(limit)


def loads_by_industry(g: Fleet) -> DataFrame:
    """Distinct loads per shipper industry as stored, largest first."""
    loads = g.loads.select("load_id", "customer_id").where(F.col("customer_id").isNotNull())
    shippers = g.shippers.select("customer_id", "industry")
    return (loads.join(shippers, "customer_id")
            .groupBy("industry").agg(F.count_distinct("load_id").alias("load_count"))
            .orderBy(F.desc("load_count"), F.asc_nulls_first("industry")))


def trips_by_route(g: Fleet) -> DataFrame:
    """Distinct trips of any status per route name, largest first."""
    trips = g.trips.select("trip_id", "route_id")
    routes = g.routes.select("route_id", "route_name")
    return (trips.join(routes, "route_id")
            .groupBy("route_name").agg(F.count_distinct("trip_id").alias("trip_count"))
            .orderBy(F.desc("trip_count"), F.asc("route_name")))


def maintenance_spend_by_make(g: Fleet) -> DataFrame:
    """Summed maintenance cost per truck make, largest first (NULL sums last)."""
    events = g.unique("maintenance_events", "truck_id", "cost_usd")
    trucks = g.unique("trucks", "make")
    return (events.join(trucks, "truck_id")
            .groupBy("make").agg(F.sum("cost_usd").alias("total_maintenance_spend"))
            .orderBy(F.desc_nulls_last("total_maintenance_spend"), F.asc_nulls_first("make")))


def hazmat_pairs(g: Fleet, limit: int = 25) -> DataFrame:
    """The first ``limit`` (load, driver) pairs where both stored lists contain ``H``.

    Every qualifying load pairs with every qualifying driver and the pairs are ordered by load
    number first, so only the ``limit`` smallest loads and the ``limit`` smallest drivers can
    appear.  Each side is cut to its own top ``limit`` before pairing, which bounds the product
    at ``limit * limit`` rows however large the tables grow.
    """
    loads = (g.unique("loads", "load_number", "required_endorsements")
             .where(has_letter("required_endorsements", "H"))
             .select("load_number").orderBy("load_number").limit(limit))
    drivers = (g.unique("drivers", "employee_id", "first_name", "last_name", "cdl_endorsements")
               .where(has_letter("cdl_endorsements", "H"))
               .select(F.col("employee_id").alias("driver_id"), "first_name", "last_name")
               .orderBy("driver_id", "first_name", "last_name").limit(limit))
    return (loads.crossJoin(drivers)
            .orderBy("load_number", "driver_id", "first_name", "last_name").limit(limit))


def trucks_with_critical_tickets(g: Fleet, limit: int = 25) -> DataFrame:
    """Up to ``limit`` distinct trucks that ever had a critical service ticket."""
    critical = g.service_tickets.where(is_enum("severity", "critical")).select("truck_id")
    cols = ["truck_number", "make", "model"]
    return (g.trucks.select("truck_id", *cols).join(critical, "truck_id", "left_semi")
            .select(*cols).distinct()
            .orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(limit))


def on_time_counts(g: Fleet) -> DataFrame:
    """Trips that have a load, and how many of them arrived by the delivery deadline."""
    trips = g.unique("trips", "load_id", "actual_arrival")
    loads = g.unique("loads", "delivery_window_end")
    on_time = F.col("actual_arrival") <= F.col("delivery_window_end")
    return (trips.join(loads, "load_id")
            .agg(F.count("*").alias("total_delivered"),
                 F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time_count")))


def unmaintained_trucks(g: Fleet, limit: int = 25) -> DataFrame:
    """Up to ``limit`` trucks with no maintenance event of any status."""
    cols = ["truck_number", "make", "model"]
    return (g.trucks.select("truck_id", *cols)
            .join(g.maintenance_events.select("truck_id"), "truck_id", "left_anti")
            .select(*cols).distinct()
            .orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(limit))


# Query id, name and function, in report order.
COMPETENCY_QUERIES = (
    ("cq01", "total_nodes", total_nodes),
    ("cq02", "trucks_by_terminal", trucks_by_terminal),
    ("cq03", "drivers_with_hos_logs", drivers_with_hos_logs),
    ("cq04", "trip_assignments", trip_assignments),
    ("cq05", "loads_by_industry", loads_by_industry),
    ("cq06", "trips_by_route", trips_by_route),
    ("cq07", "maintenance_spend_by_make", maintenance_spend_by_make),
    ("cq08", "hazmat_pairs", hazmat_pairs),
    ("cq09", "trucks_with_critical_tickets", trucks_with_critical_tickets),
    ("cq10", "on_time_counts", on_time_counts),
    ("cq11", "unmaintained_trucks", unmaintained_trucks),
)
