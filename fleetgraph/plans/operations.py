"""Reports for running the fleet: faults, loads at risk, arrival estimates, yards and fuel.

Events come decoded and each once, as the ingest gives them.  Rows that follow each other per truck
are paired with the day-bucketed neighbour operator, so a busy truck spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgraph.functions.columns import enum_value, hours_between, is_enum, utc_instant
from fleetgraph.operators.sequence import with_neighbour
from fleetgraph.operators.traverse import expand
from fleetgraph.plans.questions import DEFAULT_AS_OF
from fleetgraph.sources.tables import Fleet


def fault_code_report(faults: DataFrame, codes: DataFrame) -> DataFrame:
    """Per engine fault code: its meaning, how often it was set, on how many trucks, how fast it clears.

    Codes that only the lookup or only the events know are listed too.  A fault is active on a truck
    when the last event of that truck and code sets it.  A set counts as cleared by the next event of
    its truck and code.
    """
    code = F.concat_ws("-", "spn", "fmi")
    events = (faults.where("spn is not null and fmi is not null")
              .select(code.alias("code"), "truck_id", "event_id", "event_time", enum_value("action").alias("action"),
                      enum_value("severity").alias("sent_severity")))
    paired = with_neighbour(events, ["truck_id", "code"], ["event_time", "event_id"], ["event_time", "action"], "next")
    is_set = F.col("action") == "set"
    cleared = is_set & (F.col("next_action") == "cleared")
    known = codes.select("code", "description", "severity")
    per_code = (paired.join(known.select("code", enum_value("severity").alias("known_severity")), "code", "left")
                .groupBy("code").agg(
                    F.count_if(is_set).alias("sets"), F.count_distinct(F.when(is_set, F.col("truck_id"))).alias("trucks"),
                    F.count_if(is_set & ~F.col("next_exists")).alias("active_trucks"),
                    F.count_if(is_set & (F.col("sent_severity") != F.col("known_severity"))).alias("severity_conflicts"),
                    F.avg(F.when(cleared, hours_between(F.col("event_time"), F.col("next_event_time")))).alias("mean_hours_to_clear")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sets", "trucks", "active_trucks", "severity_conflicts")]
    return per_code.join(known, "code", "full").select("code", "description", "severity", *counts, "mean_hours_to_clear")


def loads_at_risk(g: Fleet, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loads on open trips whose truck has an unresolved critical ticket, with the customer to warn."""
    now = utc_instant(as_of)
    tickets = (g.unique("service_tickets", "truck_id", "severity", "status", "reported_at")
               .where(is_enum("severity", "critical") & ~is_enum("status", "resolved", "closed") & (F.col("reported_at") <= now))
               .groupBy("truck_id").agg(F.count("*").alias("critical_tickets")))
    trips = g.unique("trips", "truck_id", "load_id", "status").where(is_enum("status", "scheduled", "in_progress"))
    trucks = g.unique("trucks", "truck_number").join(tickets, "truck_id")
    found = expand(trips, "truck_id", trucks, "truck_id", prefix="truck_")
    found = expand(found, "load_id", g.unique("loads", "load_number", "delivery_window_end", "customer_id"), "load_id", prefix="l_")
    found = expand(found, "l_customer_id", g.unique("shippers", "name"), "customer_id", optional=True, prefix="c_")
    return found.select("trip_id", "load_id", F.col("l_load_number").alias("load_number"),
                        F.col("l_delivery_window_end").alias("delivery_window_end"),
                        F.col("truck_truck_number").alias("truck_number"), F.col("c_name").alias("customer_name"),
                        F.col("truck_critical_tickets").alias("critical_tickets"),
                        hours_between(now, F.col("l_delivery_window_end")).alias("hours_left"))


def eta_accuracy(load_events: DataFrame, g: Fleet) -> DataFrame:
    """How far arrival estimates were off, by whole days between estimate and arrival.

    A load arrives with the latest arrival among its trips; estimates sent later don't count.
    """
    arrivals = (g.table("trips").where("load_id is not null and actual_arrival is not null")
                .groupBy("load_id").agg(F.max("actual_arrival").alias("arrival")))
    estimates = (load_events.where("estimated_arrival is not null").select("load_id", "event_time", "estimated_arrival")
                 .join(arrivals, "load_id").where("event_time < arrival"))
    ahead = F.floor(hours_between(F.col("event_time"), F.col("arrival")) / 24)
    error = hours_between(F.col("estimated_arrival"), F.col("arrival"))
    return (estimates.select("load_id", ahead.alias("days_ahead"), error.alias("error")).groupBy("days_ahead")
            .agg(F.count("*").alias("estimates"), F.count_distinct("load_id").alias("loads"),
                 F.avg("error").alias("mean_error_hours"), F.avg(F.abs("error")).alias("mean_abs_error_hours"),
                 F.avg((F.col("error") > 0).cast("int")).alias("late_share")))


def yard_visits(crossings: DataFrame) -> DataFrame:
    """Stays of trucks at terminals: an enter whose next event there is a later exit."""
    events = (crossings.where(F.col("terminal_id").isNotNull() & is_enum("geofence_event", "enter", "exit"))
              .select("truck_id", "terminal_id", "event_id", "event_time", enum_value("geofence_event").alias("kind")))
    paired = with_neighbour(events, ["truck_id", "terminal_id"], ["event_time", "event_id"], ["event_time", "kind"], "next")
    return (paired.where("kind = 'enter' and next_kind = 'exit' and next_event_time > event_time")
            .select("terminal_id", "truck_id", F.col("event_time").alias("entered_at"), F.col("next_event_time").alias("left_at")))


def terminal_occupancy(crossings: DataFrame, terminals: DataFrame) -> DataFrame:
    """Trucks in each terminal's yard by day: arrivals, length of stay, and peak against capacity.

    A visit is cut at midnight.  Per terminal and day, the trucks that enter and leave at each moment
    are added up in order of time; the highest sum is the peak.  A truck that leaves at the moment
    another enters doesn't overlap with it.
    """
    visits = yard_visits(crossings)
    last_day = F.to_date(F.col("left_at") - F.expr("INTERVAL 1 MICROSECOND"))
    parts = visits.withColumn("day", F.explode(F.sequence(F.to_date("entered_at"), last_day)))
    opens, closes = F.to_timestamp("day"), F.to_timestamp(F.date_add("day", 1))
    moves = F.array(F.struct(F.greatest("entered_at", opens).alias("at"), F.lit(1).alias("change")),
                    F.struct(F.least("left_at", closes).alias("at"), F.lit(-1).alias("change")))
    inside = F.sum("change").over(Window.partitionBy("terminal_id", "day").orderBy("at"))
    peaks = (parts.select("terminal_id", "day", F.inline(moves)).groupBy("terminal_id", "day", "at")
             .agg(F.sum("change").alias("change")).withColumn("inside", inside)
             .groupBy("terminal_id", "day").agg(F.max("inside").alias("peak_trucks")))
    arrivals = (visits.groupBy("terminal_id", F.to_date("entered_at").alias("day"))
                .agg(F.count("*").alias("arrivals"), F.avg(hours_between(F.col("entered_at"), F.col("left_at"))).alias("mean_hours")))
    capacity = terminals.select("terminal_id", "capacity_trucks").distinct()
    return (peaks.join(arrivals, ["terminal_id", "day"], "left").join(capacity, "terminal_id", "left")
            .select("terminal_id", "day", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"), "mean_hours",
                    F.col("peak_trucks").cast("bigint").alias("peak_trucks"), "capacity_trucks",
                    (F.col("peak_trucks") > F.col("capacity_trucks")).alias("over_capacity")))


def trip_burn(readings: DataFrame) -> DataFrame:
    """Share of the tank burned, miles and burn per mile of each truck's trip.

    Falls of the fuel level count, rises are refuelling.  Readings may arrive in any order and more
    than once; those of a faulty sensor (outside 0 to 100) are skipped, and trips without miles too.
    """
    r = (readings.where("truck_id is not null and trip_id is not null and odometer_miles is not null and fuel_pct between 0 and 100")
         .select("truck_id", "trip_id", "reading_id", "read_at", "fuel_pct", "odometer_miles").distinct())
    paired = with_neighbour(r, ["truck_id", "trip_id"], ["read_at", "reading_id"], ["fuel_pct"])
    fall = F.when(F.col("prev_exists"), F.greatest(F.col("prev_fuel_pct") - F.col("fuel_pct"), F.lit(0.0))).otherwise(0.0)
    return (paired.groupBy("truck_id", "trip_id")
            .agg((F.max("odometer_miles") - F.min("odometer_miles")).alias("miles"), F.sum(fall).alias("fuel_used_pct"))
            .where("miles > 0").withColumn("burn", F.col("fuel_used_pct") / F.col("miles")))


def fuel_anomalies(readings: DataFrame, trucks: DataFrame, threshold: float = 0.5, min_trips: int = 4) -> DataFrame:
    """Trips whose burn per mile is far from their truck's median, to catch leaks and theft.

    A trip is listed when its burn is more than ``threshold`` above (``high``) or below (``low``) the
    truck's median, as a share of it.  Trucks with fewer than ``min_trips`` trips are left out.
    """
    trips = trip_burn(readings)
    usual = (trips.groupBy("truck_id").agg(F.median("burn").alias("usual_burn"), F.count("*").alias("trips"))
             .where((F.col("trips") >= min_trips) & (F.col("usual_burn") > 0)).drop("trips"))
    ratio = F.col("burn") / F.col("usual_burn")
    direction = F.when(ratio > 1 + threshold, "high").when(ratio < 1 - threshold, "low")
    tanks = trucks.where("truck_id is not null").select("truck_id", "fuel_capacity_gallons").distinct()
    excess = (F.col("fuel_used_pct") - F.col("usual_burn") * F.col("miles")) / 100 * F.col("fuel_capacity_gallons")
    return (trips.join(usual, "truck_id").withColumn("direction", direction).where("direction is not null")
            .join(tanks, "truck_id", "left")
            .select("truck_id", "trip_id", "miles", "fuel_used_pct", "burn", "usual_burn", "direction",
                    excess.alias("excess_gallons")))
