"""Hours-of-service: duty periods from status changes, and the clocks they drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.operators.sequence import running_total, with_neighbour
from fleetgraph.session import checkpoint_root

REST = ("off_duty", "sleeper_berth")
ON_DUTY = ("driving", "on_duty_not_driving")

DRIVING_LIMIT_H = 11.0
WINDOW_LIMIT_H = 14.0
BREAK_AFTER_DRIVING_H = 8.0
BREAK_MIN_H = 0.5
CYCLE_LIMIT_H = 70.0
CYCLE_DAYS = 8
SHIFT_RESET_REST_H = 10.0
CYCLE_RESET_REST_H = 34.0


def duty_intervals(duty: DataFrame) -> DataFrame:
    """Each duty change opens a period in its new status that ends at the driver's next change."""
    ev = duty.select("driver_id", "event_id", "event_time", "new_status", "trip_id")
    paired = with_neighbour(ev, ["driver_id"], ["event_time", "event_id"], ["event_time"], direction="next")
    end = F.col("next_event_time")
    hours = (F.unix_micros(end) - F.unix_micros(F.col("event_time"))) / 3.6e9
    return paired.select("driver_id", "event_id", F.col("new_status").alias("duty_status"), "trip_id",
                         F.col("event_time").alias("start_time"), end.alias("end_time"),
                         F.when(end.isNotNull(), hours).alias("hours"))


def _hours(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / 3.6e9


def hos_clocks(intervals: DataFrame, as_of: Column) -> DataFrame:
    """Hours used and left per driver at ``as_of`` under the five hours-of-service rules.

    All periods up to ``as_of`` count; the open one ends there.  Adjacent rest periods (off duty,
    sleeper berth) merge into one rest; a rest of 10 hours starts a new shift and one of 34 hours
    restarts the cycle.  Within the current shift: driving hours (11 allowed), elapsed time since
    the shift began (14 allowed) and driving since the last pause (8 allowed); adjacent periods
    without driving are one pause if they last 30 minutes together.  The cycle counts the on-duty
    hours since the last restart that lie in the trailing 8 days (70 allowed).  A rest still
    running at ``as_of`` ends the shift (10 hours) or the cycle (34 hours).

    Runs of rest and of pauses are numbered with the day-bucketed neighbour operator and running
    totals partitioned by driver and day; everything else is per-driver aggregates joined back to
    the periods.
    """
    edge = as_of - F.expr(f"INTERVAL {CYCLE_DAYS} DAYS")
    end = F.least(F.coalesce(F.col("end_time"), as_of), as_of)
    status = F.lower(F.trim("duty_status"))
    p = (intervals.where(F.col("start_time") <= as_of)
         .select("driver_id", "event_id", "duty_status", "start_time", end.alias("end_time"))
         .withColumn("rest", F.coalesce(status.isin(*REST), F.lit(False)))
         .withColumn("driving", F.coalesce(status == "driving", F.lit(False)))
         .withColumn("dur", _hours(F.col("start_time"), F.col("end_time")))
         .withColumn("recent", F.greatest(_hours(F.greatest(F.col("start_time"), edge), F.col("end_time")), F.lit(0.0))))
    keys, order = ["driver_id"], ["start_time", "event_id"]

    # Runs of rest and of work: a run starts where the rest flag changes.
    p = with_neighbour(p, keys, order, ["rest", "driving"])
    p = running_total(p, keys, order, F.when(~F.col("prev_exists") | (F.col("rest") != F.col("prev_rest")), 1),
                      "run")
    p = running_total(p, keys, order, F.when(~F.col("prev_exists") | (F.col("driving") != F.col("prev_driving")), 1),
                      "spell")
    # Every later step reads the numbered periods several times: cut the lineage once, to the
    # shared checkpoint folder, instead of recomputing the decode and the windows per read.
    checkpoint_root(p.sparkSession)
    p = p.checkpoint()
    runs = (p.groupBy("driver_id", "run")
            .agg(F.first("rest").alias("rest"), F.max("end_time").alias("run_end"),
                 F.max(F.struct("start_time", "event_id")).alias("run_last"),
                 F.sum("dur").alias("run_hours")))
    last = F.struct("start_time", "event_id")
    marks = runs.groupBy("driver_id").agg(
        F.max(F.when(F.col("rest") & (F.col("run_hours") >= SHIFT_RESET_REST_H), F.col("run_end"))).alias("shift_from"),
        F.max(F.when(F.col("rest") & (F.col("run_hours") >= CYCLE_RESET_REST_H), F.col("run_end"))).alias("cycle_from"),
        F.max_by(F.when(F.col("rest"), F.col("run_hours")).otherwise(0.0), F.col("run_last")).alias("resting"))
    pauses = (p.where(~F.col("driving")).groupBy("driver_id", "spell")
              .agg(F.sum("dur").alias("hours"), F.max("end_time").alias("end"))
              .where(F.col("hours") >= BREAK_MIN_H).groupBy("driver_id").agg(F.max("end").alias("pause_from")))
    status_now = p.groupBy("driver_id").agg(F.max_by("duty_status", last).alias("current_status"))
    p = p.join(marks, "driver_id").join(pauses, "driver_id", "left").join(status_now, "driver_id")
    work = ~F.col("rest")
    in_shift = work & (F.col("shift_from").isNull() | (F.col("start_time") >= F.col("shift_from")))
    in_cycle = work & (F.col("cycle_from").isNull() | (F.col("start_time") >= F.col("cycle_from")))
    after_pause = F.col("pause_from").isNull() | (F.col("start_time") >= F.col("pause_from"))
    agg = p.groupBy("driver_id", "current_status", "resting").agg(
        F.sum(F.when(in_shift & F.col("driving"), F.col("dur")).otherwise(0.0)).alias("driving_hours_used"),
        F.min(F.when(in_shift, F.col("start_time"))).alias("shift_start"),
        F.sum(F.when(in_cycle, F.col("recent")).otherwise(0.0)).alias("cycle_hours_used"),
        F.sum(F.when(in_shift & F.col("driving") & after_pause, F.col("dur")).otherwise(0.0))
        .alias("driving_since_break_hours"))
    shift_over = F.col("resting") >= SHIFT_RESET_REST_H
    cycle_over = F.col("resting") >= CYCLE_RESET_REST_H
    agg = (agg.withColumn("driving_hours_used", F.when(shift_over, 0.0).otherwise(F.col("driving_hours_used")))
           .withColumn("driving_since_break_hours", F.when(shift_over, 0.0).otherwise(F.col("driving_since_break_hours")))
           .withColumn("shift_start", F.when(~shift_over, F.col("shift_start")))
           .withColumn("cycle_hours_used", F.when(cycle_over, 0.0).otherwise(F.col("cycle_hours_used"))))
    window_used = F.when(F.col("shift_start").isNotNull(), _hours(F.col("shift_start"), as_of)).otherwise(0.0)
    out = agg.select(
        "driver_id", "current_status", "shift_start",
        "driving_hours_used",
        F.greatest(F.lit(DRIVING_LIMIT_H) - F.col("driving_hours_used"), F.lit(0.0)).alias("driving_hours_left"),
        window_used.alias("window_hours_used"),
        F.greatest(F.lit(WINDOW_LIMIT_H) - window_used, F.lit(0.0)).alias("window_hours_left"),
        "driving_since_break_hours",
        "cycle_hours_used",
        F.greatest(F.lit(CYCLE_LIMIT_H) - F.col("cycle_hours_used"), F.lit(0.0)).alias("cycle_hours_left"))
    breaches = F.array_compact(F.array(
        F.when(F.col("driving_hours_used") > DRIVING_LIMIT_H, F.lit("driving_11h")),
        F.when(F.col("window_hours_used") > WINDOW_LIMIT_H, F.lit("window_14h")),
        F.when(F.col("driving_since_break_hours") > BREAK_AFTER_DRIVING_H, F.lit("break_30m")),
        F.when(F.col("cycle_hours_used") > CYCLE_LIMIT_H, F.lit("cycle_70h_8d"))))
    return out.withColumn("breaches", breaches)
