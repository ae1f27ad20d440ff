"""Business questions and governed fleet metrics.

"Now" is always an explicit ``as_of`` instant, day ranges include both ends and a quarter is
half-open.  Measures from two fact tables are aggregated per key on each side before they
meet, so neither side's rows multiply the other's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.columns import code_list, enum_value, is_enum, utc_instant
from fleetgraph.operators.traverse import latest_per_key
from fleetgraph.sources.tables import Fleet
from fleetgraph.streaming.envelopes import DUTY, typed_events

DEFAULT_AS_OF = "2026-03-25T00:00:00Z"


def _instant(as_of: str | Column) -> Column:
    return utc_instant(as_of) if isinstance(as_of, str) else as_of


def trucks_in_maintenance_count(g: Fleet) -> DataFrame:
    """Distinct trucks whose status is ``maintenance``."""
    return (g.trucks.where(is_enum("status", "maintenance"))
            .agg(F.count_distinct("truck_id").alias("trucks_in_maintenance")))


def drivers_cdl_expiring(g: Fleet, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Drivers whose licence expires between the as-of date and ``days`` later, inclusive."""
    d0 = F.to_date(_instant(as_of))
    exp = F.col("cdl_expiration_date")
    return (g.unique("drivers", "employee_id", "first_name", "last_name", "cdl_expiration_date")
            .where(exp.between(d0, F.date_add(d0, days)))
            .select("driver_id", "employee_id", "first_name", "last_name", "cdl_expiration_date",
                    F.datediff(exp, d0).cast("int").alias("days_left")))


def loads_delivered_count(g: Fleet) -> DataFrame:
    """Distinct loads whose status is ``delivered``."""
    return (g.loads.where(is_enum("status", "delivered"))
            .agg(F.count_distinct("load_id").alias("loads_delivered")))


def trip_dispatch_roll_up(g: Fleet) -> DataFrame:
    """Each trip with its driver's name, truck, trailer and route, when all four are known."""
    trips = g.unique("trips", "trip_number", "status", "driver_id", "truck_id", "trailer_id", "route_id")
    drivers = g.unique("drivers", "first_name", "last_name")
    return (trips
            .join(drivers, "driver_id")
            .join(g.unique("trucks", "truck_number"), "truck_id")
            .join(g.unique("trailers", "trailer_number"), "trailer_id")
            .join(g.unique("routes", "route_name"), "route_id")
            .select("trip_id", "trip_number", "status",
                    F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("driver_name"),
                    "truck_number", "trailer_number", "route_name"))


def customers_with_in_transit_loads(g: Fleet) -> DataFrame:
    """Shippers with loads in transit and how many distinct such loads each has."""
    per_customer = (g.loads.where(is_enum("status", "in_transit"))
                    .groupBy("customer_id").agg(F.count_distinct("load_id").alias("in_transit_loads")))
    return (g.unique("shippers", "name").join(per_customer, "customer_id")
            .select("customer_id", "name", "in_transit_loads"))


def trucks_per_home_terminal(g: Fleet) -> DataFrame:
    """Truck count per terminal id (0 kept), counted before joining the terminal names."""
    per_terminal = (g.trucks.where(F.col("home_terminal_id").isNotNull())
                    .groupBy("home_terminal_id").agg(F.count_distinct("truck_id").alias("n")))
    terminals = g.unique("terminals", "name")
    return (terminals.join(per_terminal, terminals.terminal_id == per_terminal.home_terminal_id, "left")
            .select("terminal_id", F.col("name").alias("terminal_name"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("truck_count")))


def _capabilities(codes: Column, rule: str) -> Column:
    """The set of codes a driver's list satisfies, sorted and without repeats."""
    if rule == "both_h":
        return F.array_sort(F.array_distinct(codes))

    def has(x: str) -> Column:
        return F.array_contains(codes, x)

    expanded = F.concat(
        codes,
        F.when(has("X"), F.array(F.lit("H"), F.lit("N"), F.lit("X"))).otherwise(F.array().cast("array<string>")),
        F.when(has("H") & has("N"), F.array(F.lit("X"))).otherwise(F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(expanded))


def eligible_drivers(g: Fleet, rule: str = "both_h") -> DataFrame:
    """For each hazmat load, the number of distinct drivers who may haul it.

    Rule ``both_h``: the load needs H and the driver holds H.  Rule ``all_required``: the
    driver holds every required code, where a held X counts as H, N and X and a required X is
    also met by H with N.

    No load is paired with any driver.  Drivers are grouped by the set of codes they satisfy,
    and loads by the set they require.  A required set meets the driver sets that hold its first
    code, and those that hold the rest too are counted.  Each load then looks up its own set.
    """
    if rule not in ("both_h", "all_required"):
        raise ValueError(f"unknown rule {rule!r}")
    drivers = g.table("drivers").select(
        "driver_id", _capabilities(F.coalesce(code_list("cdl_endorsements"),
                                              F.array().cast("array<string>")), rule).alias("caps"))
    per_set = drivers.groupBy("caps").agg(F.count_distinct("driver_id").alias("n"))
    codes = F.coalesce(code_list("required_endorsements"), F.array().cast("array<string>"))
    loads = (g.unique("loads", "load_number", "required_endorsements")
             .select("load_id", "load_number", codes.alias("codes"))
             .where(F.array_contains("codes", "H") | F.array_contains("codes", "X")))
    if rule == "both_h":
        need = F.when(F.array_contains("codes", "H"), F.array(F.lit("H")))
    else:
        need = F.array_sort(F.array_distinct(F.col("codes")))
    loads = loads.withColumn("need", need)
    needed = loads.where(F.size("need") > 0).select("need").distinct().withColumn("code", F.get("need", F.lit(0)))
    counts = (per_set.select("caps", "n", F.explode("caps").alias("code")).join(needed, "code")
              .where(F.size(F.array_except("need", "caps")) == 0)
              .groupBy("need").agg(F.sum("n").alias("eligible_drivers")))
    return (loads.join(counts, "need", "left")
            .select("load_id", "load_number",
                    F.coalesce("eligible_drivers", F.lit(0)).cast("bigint").alias("eligible_drivers")))


def trucks_with_recent_critical_tickets(g: Fleet, as_of: str = DEFAULT_AS_OF,
                                        days: int = 90) -> DataFrame:
    """Trucks with a critical ticket reported within ``days`` before ``as_of`` (inclusive)."""
    t = _instant(as_of)
    tickets = (g.service_tickets
               .where(is_enum("severity", "critical")
                      & F.col("reported_at").between(t - F.expr(f"INTERVAL {int(days)} DAYS"), t))
               .groupBy("truck_id")
               .agg(F.count_distinct("service_ticket_id").alias("critical_tickets"),
                    F.max("reported_at").alias("last_reported_at")))
    return (g.unique("trucks", "truck_number").join(tickets, "truck_id")
            .select("truck_id", "truck_number", "critical_tickets", "last_reported_at"))


def completed_trips_per_route(g: Fleet) -> DataFrame:
    """Completed trips per route id, keeping routes with none."""
    per_route = (g.trips.where(is_enum("status", "completed"))
                 .groupBy("route_id").agg(F.count_distinct("trip_id").alias("n")))
    return (g.unique("routes", "route_name").join(per_route, "route_id", "left")
            .select("route_id", "route_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("completed_trips")))


def drivers_between_cities(g: Fleet, city_a: str, city_b: str) -> DataFrame:
    """Drivers of trips on a route linking two cities, in either direction.

    Terminals are first cut to the two cities, so the route lookup joins two small sides.
    """
    a, b = city_a.strip().lower(), city_b.strip().lower()
    city = F.lower(F.trim("city"))
    terms = g.terminals.where(city.isin(a, b)).select("terminal_id", city.alias("city"))
    origin = terms.select(F.col("terminal_id").alias("origin_terminal_id"), F.col("city").alias("oc"))
    dest = terms.select(F.col("terminal_id").alias("destination_terminal_id"), F.col("city").alias("dc"))
    routes = (g.routes.select("route_id", "origin_terminal_id", "destination_terminal_id")
              .join(origin, "origin_terminal_id").join(dest, "destination_terminal_id")
              .where(((F.col("oc") == a) & (F.col("dc") == b)) | ((F.col("oc") == b) & (F.col("dc") == a)))
              .select("route_id").distinct())
    per_driver = (g.trips.select("trip_id", "driver_id", "route_id")
                  .join(routes, "route_id", "left_semi")
                  .groupBy("driver_id").agg(F.count_distinct("trip_id").alias("trips")))
    return (g.unique("drivers", "employee_id", "first_name", "last_name").join(per_driver, "driver_id")
            .select("driver_id", "employee_id", "first_name", "last_name", "trips"))


def total_distance_per_driver(g: Fleet) -> DataFrame:
    """Completed trips and summed route distance per driver, keeping drivers with none."""
    trips = (g.trips.where(is_enum("status", "completed"))
             .select("trip_id", "driver_id", "route_id").distinct())
    routes = g.unique("routes", "distance_miles")
    per_driver = (trips.join(routes, "route_id", "left")
                  .groupBy("driver_id")
                  .agg(F.count("*").alias("n"), F.sum("distance_miles").alias("d")))
    return (g.unique("drivers", "employee_id").join(per_driver, "driver_id", "left")
            .select("driver_id", "employee_id",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("completed_trips"),
                    F.coalesce("d", F.lit(0.0)).cast("double").alias("total_distance_miles")))


def trucks_without_maintenance(g: Fleet) -> DataFrame:
    """Every truck with no maintenance event of any status."""
    return (g.unique("trucks", "truck_number", "make", "model")
            .join(g.maintenance_events.select("truck_id"), "truck_id", "left_anti")
            .select("truck_id", "truck_number", "make", "model"))


def on_time_delivery_rate(g: Fleet, as_of: str = DEFAULT_AS_OF, basis: str = "delivery") -> DataFrame:
    """Share of this quarter's trips that met their load's window.

    Basis ``delivery`` takes trips arriving in the quarter against ``delivery_window_end``;
    basis ``pickup`` takes trips departing in the quarter against ``pickup_window_end``.
    """
    if basis == "delivery":
        actual, deadline = "actual_arrival", "delivery_window_end"
    elif basis == "pickup":
        actual, deadline = "actual_departure", "pickup_window_end"
    else:
        raise ValueError(f"unknown basis {basis!r}")
    start = F.date_trunc("quarter", _instant(as_of))
    end = F.add_months(start, 3).cast("timestamp")
    trips = (g.trips.select("trip_id", "load_id", actual)
             .where((F.col(actual) >= start) & (F.col(actual) < end))
             .distinct())
    loads = g.unique("loads", deadline)
    on_time = F.col(actual) <= F.col(deadline)
    return (trips.join(loads, "load_id")
            .agg(F.count("*").alias("trips"), F.count_if(on_time).alias("on_time"))
            .select(F.lit(basis).alias("basis"), "trips", "on_time",
                    F.try_divide(F.lit(100.0) * F.col("on_time"), F.col("trips")).alias("on_time_pct")))


def trip_miles() -> Column:
    """Odometer miles of a trip when both readings exist and do not run backwards."""
    d = F.col("odometer_end") - F.col("odometer_start")
    return F.when(d >= 0, d)


def fleet_mpg(g: Fleet, fuel: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Miles per gallon over trips completed in the trailing ``days``.

    ``fuel`` is gallons per (trip, truck) from telemetry; a trip uses the row of its own truck.
    """
    t = _instant(as_of)
    recent = (g.trips.where(is_enum("status", "completed")
                            & F.col("actual_arrival").between(t - F.expr(f"INTERVAL {int(days)} DAYS"), t))
              .select("trip_id", "truck_id", trip_miles().alias("miles"))
              .distinct())
    gallons = fuel.select("trip_id", "truck_id", "gallons").where(F.col("gallons").isNotNull())
    joined = recent.join(gallons, ["trip_id", "truck_id"], "left")
    used = F.col("miles").isNotNull() & F.col("gallons").isNotNull()
    return (joined.agg(F.count("*").alias("recent_trips"),
                       F.count_if(used).alias("trips_used"),
                       F.sum(F.when(used, F.col("miles"))).alias("miles"),
                       F.sum(F.when(used, F.col("gallons"))).alias("gallons"))
            .select("recent_trips", "trips_used", F.col("miles").cast("bigint").alias("miles"),
                    F.col("gallons").cast("double").alias("gallons"),
                    F.when(F.col("gallons") != 0, F.col("miles") / F.col("gallons")).alias("mpg"),
                    (F.col("trips_used") > 0).alias("fuel_available")))


def maintenance_cost_per_10k_miles(g: Fleet) -> DataFrame:
    """Maintenance cost per 10,000 trip miles for each make.

    Costs and miles are summed per truck on their own sides, then per make, so the two fact
    tables never multiply each other's rows.
    """
    trucks = g.unique("trucks", "make")
    cost = (g.unique("maintenance_events", "truck_id", "cost_usd")
            .groupBy("truck_id").agg(F.sum("cost_usd").alias("cost")))
    miles = (g.trips.where(is_enum("status", "completed"))
             .select("trip_id", "truck_id", trip_miles().alias("m"))
             .distinct()
             .groupBy("truck_id").agg(F.sum("m").alias("miles")))
    per_make = (trucks.join(cost, "truck_id", "left").join(miles, "truck_id", "left")
                .groupBy("make")
                .agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("maintenance_cost"),
                     F.coalesce(F.sum("miles"), F.lit(0)).cast("bigint").alias("trip_miles")))
    return per_make.select(
        "make", "maintenance_cost", "trip_miles",
        F.when(F.col("trip_miles") != 0,
               F.col("maintenance_cost") / (F.col("trip_miles") / F.lit(10000.0))).alias("cost_per_10k_miles"))


def active_trucks(g: Fleet) -> DataFrame:
    """Trucks counted under four readings of 'active', one row per reading."""
    open_trip_trucks = (g.trips.where(~is_enum("status", "completed") | F.col("status").isNull())
                        .select("truck_id").where(F.col("truck_id").isNotNull()).distinct()
                        .withColumn("on_trip", F.lit(True)))
    trucks = g.unique("trucks", "status").join(open_trip_trucks, "truck_id", "left")
    s = enum_value("status")
    counts = trucks.agg(
        F.count_if(s == "available").alias("available"),
        F.count_if(s == "en_route").alias("en_route"),
        F.count_if(F.coalesce(s != "out_of_service", F.lit(True))).alias("not_out_of_service"),
        F.count_if(F.coalesce(F.col("on_trip"), F.lit(False))).alias("on_open_trip"))
    return counts.unpivot([], ["available", "en_route", "not_out_of_service", "on_open_trip"],
                          "reading", "trucks")


def late_loads(g: Fleet, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loads late under three readings, flagged side by side; only loads with a flag appear."""
    t = _instant(as_of)
    per_load = (g.trips.select("load_id", "actual_departure", "actual_arrival", "scheduled_arrival")
                .groupBy("load_id")
                .agg(F.max(F.col("actual_departure") <= t).alias("picked_up"),
                     F.max(F.col("actual_arrival") <= t).alias("delivered"),
                     F.max(F.col("actual_arrival") > F.col("scheduled_arrival")).alias("late_arrival")))
    loads = (g.unique("loads", "load_number", "status", "pickup_window_end", "delivery_window_end")
             .where(~is_enum("status", "cancelled") | F.col("status").isNull()))
    out = (loads.join(per_load, "load_id", "left")
           .select("load_id", "load_number",
                   ((F.col("pickup_window_end") < t) & ~F.coalesce("picked_up", F.lit(False))).alias("pickup_missed"),
                   ((F.col("delivery_window_end") < t) & ~F.coalesce("delivered", F.lit(False))).alias("delivery_missed"),
                   F.coalesce("late_arrival", F.lit(False)).alias("arrived_late")))
    return out.where(F.coalesce("pickup_missed", F.lit(False)) | F.coalesce("delivery_missed", F.lit(False))
                     | F.col("arrived_late"))


def driver_duty_state_as_of(g: Fleet, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each driver's latest duty status and remaining hours at ``as_of``."""
    t = _instant(as_of)
    events = (typed_events(g.fleet_events, DUTY, deduplicate=False)
              .where(F.col("event_time") <= t)
              .select("driver_id", "event_id", "event_time", "new_status",
                      "driving_hours_remaining", "duty_hours_remaining", "cycle_hours_remaining"))
    latest = latest_per_key(events, ["driver_id"], ["event_time", "event_id"])
    return latest.select("driver_id", F.col("new_status").alias("duty_status"),
                         F.col("event_time").alias("since"), "driving_hours_remaining",
                         "duty_hours_remaining", "cycle_hours_remaining")


BLOCKERS = ("truck_unknown", "truck_not_available", "trip_not_scheduled", "driver_log_unknown",
            "no_driving_hours", "no_duty_hours")


def dispatch_readiness(g: Fleet, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each upcoming (trip, truck) request: statuses, remaining hours and blockers.

    It recommends and writes nothing.
    """
    t = _instant(as_of)
    upcoming = g.trips.where(F.col("scheduled_departure") > t)
    requests = upcoming.select("trip_id", "truck_id").distinct()
    trip_info = (upcoming.select("trip_id", "driver_id", enum_value("status").alias("trip_status"))
                 .distinct())
    trucks = (g.unique("trucks", "status")
              .select("truck_id", enum_value("status").alias("truck_status"), F.lit(True).alias("_known")))
    duty = (driver_duty_state_as_of(g, as_of)
            .select("driver_id", "driving_hours_remaining", "duty_hours_remaining",
                    F.lit(True).alias("_log")))
    r = (requests.join(trip_info, "trip_id", "left")
         .join(trucks, "truck_id", "left")
         .join(duty, "driver_id", "left"))
    known = F.coalesce("_known", F.lit(False))
    log = F.coalesce("_log", F.lit(False))
    flags = [
        ~known,
        known & ~F.coalesce(F.col("truck_status") == "available", F.lit(False)),
        ~F.coalesce(F.col("trip_status") == "scheduled", F.lit(False)),
        ~log,
        log & F.coalesce(F.col("driving_hours_remaining") <= 0, F.lit(False)),
        log & F.coalesce(F.col("duty_hours_remaining") <= 0, F.lit(False)),
    ]
    blockers = F.array_compact(F.array(*[F.when(f, F.lit(name)) for f, name in zip(flags, BLOCKERS)]))
    return (r.select("trip_id", "truck_id", "truck_status", "trip_status",
                     "driving_hours_remaining", "duty_hours_remaining", blockers.alias("blockers"))
            .withColumn("ready", F.size("blockers") == 0))


def on_time_rate_by_route(g: Fleet) -> DataFrame:
    """On-time delivery per route: arrived trips, those by the load's deadline, and the share.

    A trip counts when it has arrived and its load is known; routes with no such trip are
    absent.  Trips are counted per route before the route names are joined.
    """
    trips = g.unique("trips", "route_id", "load_id", "actual_arrival").where(F.col("actual_arrival").isNotNull())
    loads = g.unique("loads", "delivery_window_end")
    per_route = (trips.join(loads, "load_id")
                 .groupBy("route_id")
                 .agg(F.count("*").alias("delivered_trips"),
                      F.count_if(F.col("actual_arrival") <= F.col("delivery_window_end")).alias("on_time_trips")))
    return (per_route.join(g.unique("routes", "route_name"), "route_id")
            .select("route_id", "route_name", "delivered_trips", "on_time_trips",
                    F.try_divide(F.lit(100.0) * F.col("on_time_trips"), F.col("delivered_trips")).alias("on_time_pct")))


def terminal_utilization(g: Fleet) -> DataFrame:
    """Trucks homed at each terminal against its parking capacity, keeping empty terminals."""
    per_terminal = (g.trucks.where(F.col("home_terminal_id").isNotNull())
                    .groupBy("home_terminal_id").agg(F.count_distinct("truck_id").alias("n")))
    terminals = g.unique("terminals", "name", "capacity_trucks")
    homed = F.coalesce("n", F.lit(0)).cast("bigint")
    return (terminals.join(per_terminal, terminals.terminal_id == per_terminal.home_terminal_id, "left")
            .select("terminal_id", "name", "capacity_trucks", homed.alias("trucks_homed"),
                    F.when(F.col("capacity_trucks") > 0,
                           F.lit(100.0) * homed / F.col("capacity_trucks")).alias("utilization_pct")))
