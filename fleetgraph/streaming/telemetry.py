"""Jobs over decoded telemetry: time windows, fuel per trip, geofence crossings, series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.columns import haversine_miles
from fleetgraph.operators.sequence import with_neighbour

READING_SECONDS = 30


def telemetry_windows(telemetry: DataFrame, size_seconds: int = 3600, slide_seconds: int | None = None) -> DataFrame:
    """Per truck and window: readings seen and expected, mean speed, odometer miles.

    Windows are aligned to UTC epoch multiples of ``size_seconds``; with ``slide_seconds``
    they slide (a reading falls in every window covering it).  The aggregate is partial on the
    map side, so a busy truck does not gather in one task.
    """
    if slide_seconds:
        w = F.window("event_time", f"{int(size_seconds)} seconds", f"{int(slide_seconds)} seconds")
    else:
        w = F.window("event_time", f"{int(size_seconds)} seconds")
    agg = (telemetry.groupBy("truck_id", w.alias("w"))
           .agg(F.count_distinct("event_id").alias("readings"),
                F.avg("speed_mph").alias("avg_speed_mph"),
                (F.max("odometer_miles") - F.min("odometer_miles")).alias("miles")))
    return agg.select("truck_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", F.lit(size_seconds // READING_SECONDS).cast("bigint").alias("expected_readings"),
                      "avg_speed_mph", F.col("miles").cast("bigint").alias("miles"))


def window_partials(telemetry: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """Mergeable partial aggregates per truck and tumbling window.

    Partials from disjoint sets of events (such as successive micro-batches of exactly-once
    events) combine with :func:`merge_window_partials` into the same result as
    :func:`telemetry_windows` over all events.
    """
    w = F.window("event_time", f"{int(size_seconds)} seconds")
    return (telemetry.groupBy("truck_id", w.alias("w"))
            .agg(F.count("*").alias("readings"), F.sum("speed_mph").alias("speed_sum"),
                 F.count("speed_mph").alias("speed_n"), F.min("odometer_miles").alias("odo_min"),
                 F.max("odometer_miles").alias("odo_max"))
            .select("truck_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "speed_sum", "speed_n", "odo_min", "odo_max"))


def merge_window_partials(partials: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """The windows roll-up from partial aggregates."""
    return (partials.groupBy("truck_id", "window_start", "window_end")
            .agg(F.sum("readings").alias("readings"), F.sum("speed_sum").alias("s"), F.sum("speed_n").alias("n"),
                 F.min("odo_min").alias("lo"), F.max("odo_max").alias("hi"))
            .select("truck_id", "window_start", "window_end", F.col("readings").cast("bigint").alias("readings"),
                    F.lit(size_seconds // READING_SECONDS).cast("bigint").alias("expected_readings"),
                    F.try_divide(F.col("s"), F.col("n")).alias("avg_speed_mph"),
                    (F.col("hi") - F.col("lo")).cast("bigint").alias("miles")))


def hourly_truck_sketches(telemetry: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of truck ids per UTC hour; sketches of any batches merge."""
    return (telemetry.groupBy(F.date_trunc("hour", F.col("event_time")).alias("hour_start"))
            .agg(F.hll_sketch_agg("truck_id", lg_config_k).alias("sketch")))


def trucks_per_hour_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct trucks per hour from merged sketches."""
    return (sketches.groupBy("hour_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trucks")))


def trip_fuel(telemetry: DataFrame, trucks: DataFrame) -> DataFrame:
    """Gallons burned per (trip, truck): falls in fuel level times the truck's tank size.

    Rises are refuelling and add nothing.  Consecutive readings are paired per (trip, truck)
    in ``(event_time, event_id)`` order with a day-bucketed window.
    """
    r = (telemetry.where(F.col("trip_id").isNotNull() & F.col("fuel_pct").between(0, 100))
         .select("trip_id", "truck_id", "event_id", "event_time", "fuel_pct"))
    paired = with_neighbour(r, ["trip_id", "truck_id"], ["event_time", "event_id"], ["fuel_pct"])
    fall = F.greatest(F.col("prev_fuel_pct") - F.col("fuel_pct"), F.lit(0.0))
    per_trip = (paired.groupBy("trip_id", "truck_id")
                .agg(F.count("*").alias("readings"),
                     F.coalesce(F.sum(F.when(F.col("prev_exists"), fall)), F.lit(0.0)).alias("fuel_used_pct")))
    tanks = (trucks.select("truck_id", "fuel_capacity_gallons").where(F.col("truck_id").isNotNull())
             .distinct())
    return (per_trip.join(tanks, "truck_id", "left")
            .select("trip_id", "truck_id", "readings", "fuel_used_pct",
                    (F.col("fuel_used_pct") / 100.0 * F.col("fuel_capacity_gallons")).alias("gallons")))


# Grid cell size in degrees for the geofence candidate join.
_CELL_DEG = 0.25
_MILES_PER_DEG_LAT = 69.0


def _terminal_cells(terminals: DataFrame, radius_miles: float) -> DataFrame:
    """Each terminal under every grid cell its radius reaches (a few cells per terminal)."""
    dlat = radius_miles / _MILES_PER_DEG_LAT * 1.01
    t = (terminals.select("terminal_id", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
         .where(F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
         .distinct())
    cos = F.greatest(F.cos(F.radians(F.greatest(F.abs("t_lat") - dlat, F.lit(0.0)))), F.lit(1e-6))
    dlon = F.least(F.lit(radius_miles / _MILES_PER_DEG_LAT * 1.01) / cos, F.lit(180.0))
    lat_cells = F.sequence(F.floor((F.col("t_lat") - dlat) / _CELL_DEG).cast("int"),
                           F.floor((F.col("t_lat") + dlat) / _CELL_DEG).cast("int"))
    lon_cells = F.sequence(F.floor((F.col("t_lon") - dlon) / _CELL_DEG).cast("int"),
                           F.floor((F.col("t_lon") + dlon) / _CELL_DEG).cast("int"))
    n_lon = int(round(360 / _CELL_DEG))
    return (t.withColumn("lat_cell", F.explode(lat_cells))
            .withColumn("lon_cell", F.explode(lon_cells))
            .withColumn("lon_cell", F.pmod(F.col("lon_cell") + n_lon // 2, F.lit(n_lon)) - n_lon // 2))


def geofence_crossings(telemetry: DataFrame, terminals: DataFrame, radius_miles: float = 0.5) -> DataFrame:
    """Terminal enter and exit events derived from positions crossing each terminal's radius.

    Candidate terminals come from an equi-join on a lat/lon grid cell, never from pairing every
    reading with every terminal.  Each cell holds the few terminals near it, so a reading meets them in
    one row and gets the sorted set of those it is inside; comparing that set with the truck's previous reading gives the crossings.
    """
    n_lon = int(round(360 / _CELL_DEG))
    r = (telemetry.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
         .select("truck_id", "event_id", "event_time", "latitude", "longitude"))
    cells = (r.withColumn("lat_cell", F.floor(F.col("latitude") / _CELL_DEG).cast("int"))
             .withColumn("lon_cell", F.pmod(F.floor(F.col("longitude") / _CELL_DEG).cast("int") + n_lon // 2,
                                            F.lit(n_lon)) - n_lon // 2))
    around = (_terminal_cells(terminals, radius_miles).groupBy("lat_cell", "lon_cell")
              .agg(F.collect_set(F.struct("terminal_id", "t_lat", "t_lon")).alias("around")))
    inside = F.filter("around", lambda t: haversine_miles(F.col("latitude"), F.col("longitude"), t["t_lat"], t["t_lon"])
                      <= radius_miles)
    ids = F.array_sort(F.array_distinct(F.transform(inside, lambda t: t["terminal_id"])))
    readings = (cells.join(around, ["lat_cell", "lon_cell"], "left")
                .select("truck_id", "event_id", "event_time",
                        F.coalesce(ids, F.array().cast("array<string>")).alias("inside")))
    paired = with_neighbour(readings, ["truck_id"], ["event_time", "event_id"], ["inside"])
    changes = paired.where(F.col("prev_exists") & (F.col("inside") != F.col("prev_inside")))
    enters = changes.select("truck_id", F.explode(F.array_except("inside", "prev_inside")).alias("terminal_id"),
                            F.lit("enter").alias("crossing"), "event_id", "event_time")
    exits = changes.select("truck_id", F.explode(F.array_except("prev_inside", "inside")).alias("terminal_id"),
                           F.lit("exit").alias("crossing"), "event_id", "event_time")
    return enters.unionByName(exits)


def trucks_reporting_per_hour(telemetry: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct trucks sending telemetry per UTC hour, estimated with HyperLogLog++.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges sketches across
    partitions, so its memory does not grow with the number of trucks.
    """
    hour = F.date_trunc("hour", F.col("event_time"))
    count = F.count_distinct("truck_id") if exact else F.approx_count_distinct("truck_id", 0.01)
    return telemetry.groupBy(hour.alias("hour_start")).agg(count.alias("trucks"))
