"""Reports on how trips were planned and driven: clashing bookings, empty runs, route estimates.

Rows that follow each other per truck or trip are paired with the day-bucketed neighbour operator, and
overlapping trips meet by day, so a busy truck spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.columns import enum_value, haversine_miles, hours_between, is_enum
from fleetgraph.operators.sequence import with_neighbour
from fleetgraph.operators.traverse import expand
from fleetgraph.sources.tables import Fleet

RESOURCES = ("truck", "trailer", "driver")


def double_bookings(g: Fleet) -> DataFrame:
    """Pairs of trips that need the same truck, trailer or driver at the same time.

    Actual times count where known, else scheduled ones.  Cancelled trips and trips that don't end after
    their start are left out.  A trip that starts just when another ends doesn't clash with it.

    Of two clashing trips the later one starts while the earlier one lasts.  So each trip is listed under
    the days it lasts and looked up by the day it starts, which finds every pair once.
    """
    trips = (g.unique("trips", "status", "scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival",
                      *(f"{r}_id" for r in RESOURCES))
             .where(F.coalesce(enum_value("status") != "cancelled", F.lit(True)))
             .withColumn("start", F.coalesce("actual_departure", "scheduled_departure"))
             .withColumn("end", F.coalesce("actual_arrival", "scheduled_arrival")).where(F.col("end") > F.col("start")))
    uses = F.array(*(F.struct(F.lit(r).alias("resource"), F.col(f"{r}_id").alias("resource_id")) for r in RESOURCES))
    booked = trips.select("trip_id", "start", "end", F.inline(uses)).where("resource_id is not null")
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    lasting = booked.select("resource", "resource_id", F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"),
                            F.col("trip_id").alias("first_trip_id"), F.col("start").alias("first_start"),
                            F.col("end").alias("first_end"))
    starting = booked.withColumn("day", F.to_date("start"))
    earlier = F.struct("first_start", "first_trip_id") < F.struct(F.col("start"), F.col("trip_id"))
    return (lasting.join(starting, ["resource", "resource_id", "day"]).where(earlier & (F.col("start") < F.col("first_end")))
            .select("resource", "resource_id", "first_trip_id", F.col("trip_id").alias("second_trip_id"),
                    F.col("start").alias("clash_start"),
                    hours_between(F.col("start"), F.least("end", "first_end")).alias("clash_hours")))


def empty_miles(g: Fleet) -> DataFrame:
    """How far each truck runs empty from a delivery to its next pickup, against its loaded miles.

    Empty runs are great-circle miles between terminals, 0 within one.  Only completed trips with a truck,
    a departure and a known route count.
    """
    places = g.unique("terminals", "latitude", "longitude")
    routes = g.unique("routes", "origin_terminal_id", "destination_terminal_id", "distance_miles")
    routes = expand(routes, "origin_terminal_id", places, "terminal_id", prefix="from_")
    routes = expand(routes, "destination_terminal_id", places, "terminal_id", prefix="to_")
    trips = (g.unique("trips", "truck_id", "route_id", "status", "actual_departure")
             .where(is_enum("status", "completed") & F.col("truck_id").isNotNull() & F.col("actual_departure").isNotNull())
             .drop("status").join(routes, "route_id"))
    place = ["to_terminal_id", "to_latitude", "to_longitude"]
    paired = with_neighbour(trips, ["truck_id"], ["actual_departure", "trip_id"], place)
    run = F.when(F.col("prev_to_terminal_id") != F.col("from_terminal_id"), haversine_miles(
        F.col("prev_to_latitude"), F.col("prev_to_longitude"), F.col("from_latitude"), F.col("from_longitude")))
    total = F.col("loaded_miles") + F.col("empty_miles")
    return (paired.groupBy("truck_id")
            .agg(F.count("*").alias("trips"), F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("loaded_miles"),
                 F.coalesce(F.sum(run), F.lit(0.0)).alias("empty_miles"))
            .withColumn("empty_share", F.when(total != 0, F.col("empty_miles") / total)))


def fuel_stops(readings: DataFrame) -> DataFrame:
    """How often each trip's tank was filled: rises of the fuel level from one reading to the next.

    Readings may come in any order and more than once; those of a faulty sensor (outside 0 to 100) are
    skipped, and a trip that has no others is left out.
    """
    valid = (readings.where("trip_id is not null and fuel_pct between 0 and 100")
             .select("trip_id", "reading_id", "read_at", "fuel_pct").distinct())
    paired = with_neighbour(valid, ["trip_id"], ["read_at", "reading_id"], ["fuel_pct"])
    return paired.groupBy("trip_id").agg(F.count_if(F.col("fuel_pct") > F.col("prev_fuel_pct")).alias("fuel_stops"))


def route_plan_accuracy(g: Fleet, readings: DataFrame) -> DataFrame:
    """How far each route's planned miles, hours and fuel stops are from its completed trips.

    Each mean is over the trips whose figure is known: miles need both odometer readings and hours both
    actual times, neither running backwards.  The ``_off`` columns are mean minus plan.
    """
    miles = F.col("odometer_end") - F.col("odometer_start")
    hours = hours_between(F.col("actual_departure"), F.col("actual_arrival"))
    driven = (g.unique("trips", "route_id", "status", "odometer_start", "odometer_end", "actual_departure", "actual_arrival")
              .where(is_enum("status", "completed"))
              .select("trip_id", "route_id", F.when(miles >= 0, miles).alias("miles"), F.when(hours >= 0, hours).alias("hours"))
              .join(fuel_stops(readings), "trip_id", "left")
              .groupBy("route_id").agg(F.count("*").alias("trips"), *(F.avg(c).alias(f"mean_{c}")
                                                                      for c in ("miles", "hours", "fuel_stops"))))
    plans = {"miles": "distance_miles", "hours": "estimated_hours_with_stops", "fuel_stops": "fuel_stops_recommended"}
    return (g.unique("routes", *plans.values()).join(driven, "route_id", "left")
            .select("route_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), *(f"mean_{c}" for c in plans),
                    *((F.col(f"mean_{c}") - F.col(plan)).alias(f"{c}_off") for c, plan in plans.items())))
