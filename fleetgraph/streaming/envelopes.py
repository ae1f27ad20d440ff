"""Raw event envelopes and their five typed bodies.

An envelope is ``event_id, event_type, event_time, source, partition_key, enqueued_at, body``
with the body as JSON text.  An envelope is accepted when its type is one of the five known
types (ignoring case and surrounding spaces), its body is a JSON object and the body's subject
id is present.  Out-of-range values are kept; validation is a separate job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("event_id string, event_type string, event_time timestamp, source string, "
                   "partition_key string, enqueued_at timestamp, body string")

TELEMETRY = "TelemetryEvent"
FAULT = "EngineFaultEvent"
GEOFENCE = "GeofenceEvent"
DUTY = "HOSStatusChangeEvent"
LOAD_STATUS = "LoadStatusEvent"

EVENT_TYPES = (TELEMETRY, FAULT, GEOFENCE, DUTY, LOAD_STATUS)

# Body fields of each type, in output order, with their Spark types.
BODY_SCHEMAS: dict[str, str] = {
    TELEMETRY: "truck_id string, trip_id string, driver_id string, latitude double, "
               "longitude double, speed_mph double, heading_degrees bigint, fuel_pct double, "
               "engine_temp_f bigint, oil_pressure_psi bigint, odometer_miles bigint, "
               "engine_rpm bigint, ambient_temp_f bigint, def_level_pct double",
    FAULT: "truck_id string, trip_id string, driver_id string, spn bigint, fmi bigint, "
           "fault_description string, severity string, occurrence_count bigint, "
           "latitude double, longitude double, action string",
    GEOFENCE: "truck_id string, trip_id string, driver_id string, terminal_id string, "
              "terminal_name string, geofence_event string, latitude double, longitude double",
    DUTY: "driver_id string, trip_id string, truck_id string, previous_status string, "
          "new_status string, driving_hours_used double, driving_hours_remaining double, "
          "duty_hours_used double, duty_hours_remaining double, cycle_hours_used double, "
          "cycle_hours_remaining double, break_time_remaining_minutes bigint, "
          "latitude double, longitude double",
    LOAD_STATUS: "load_id string, trip_id string, customer_id string, load_number string, "
                 "previous_status string, new_status string, terminal_id string, "
                 "latitude double, longitude double, estimated_arrival string, notes string",
}

# The id a body must carry for its envelope to be accepted.
SUBJECT_ID: dict[str, str] = {
    TELEMETRY: "truck_id",
    FAULT: "truck_id",
    GEOFENCE: "truck_id",
    DUTY: "driver_id",
    LOAD_STATUS: "load_id",
}

# Short names used for typed tables.
TABLE_NAMES: dict[str, str] = {
    TELEMETRY: "telemetry",
    FAULT: "engine_faults",
    GEOFENCE: "geofence_events",
    DUTY: "duty_changes",
    LOAD_STATUS: "load_status_events",
}


def canonical_type(c: str | Column = "event_type") -> Column:
    """The known type spelled canonically, or the trimmed raw type when unknown."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.trim(col))
    expr = None
    for t in EVENT_TYPES:
        cond = folded == F.lit(t.lower())
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.otherwise(F.trim(col))


def is_json_object(c: str | Column = "body") -> Column:
    """True when the text is one JSON object; NULL, malformed text and text after it give False."""
    col = F.col(c) if isinstance(c, str) else c
    closed = F.btrim(col, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce(closed & F.json_object_keys(col).isNotNull(), F.lit(False))


def parse_body(event_type: str, body: str | Column = "body") -> Column:
    """The body struct of one event type; whole numbers are still decimals, see ``body_field``."""
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(col, BODY_SCHEMAS[event_type].replace("bigint", "decimal(38,6)"))


def body_field(event_type: str, name: str, struct: str = "b") -> Column:
    """A field of a parsed body in its declared type: ``12.0`` is the whole number 12, ``12.5`` is none."""
    value = F.col(f"{struct}.{name}")
    if f"{name} bigint" in BODY_SCHEMAS[event_type]:
        value = F.when(value == F.floor(value), value.try_cast("bigint"))
    return value.alias(name)


def body_columns(event_type: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in BODY_SCHEMAS[event_type].split(",")]


def first_arrivals(raw: DataFrame) -> DataFrame:
    """One row per event id: the envelope as it first arrived (earliest ``enqueued_at``).

    An aggregate on ``event_id`` with a partial, map-side stage, so repeated deliveries are
    folded before the shuffle.
    """
    others = [c for c in raw.columns if c not in ("event_id", "enqueued_at")]
    first = F.min_by(F.struct(F.col("enqueued_at"), *[F.col(c) for c in others]),
                     F.col("enqueued_at"))
    return (raw.groupBy("event_id").agg(first.alias("_first"))
            .select("event_id", "_first.*")
            .select(*raw.columns))


def typed_events(raw: DataFrame, event_type: str, deduplicate: bool = True) -> DataFrame:
    """Accepted events of one type: envelope columns plus the typed body fields.

    Filters on the type before parsing, so other types never reach the JSON parser, and
    de-duplicates after filtering so the shuffle carries only this type's rows.
    """
    subject = SUBJECT_ID[event_type]
    df = (raw.where(canonical_type("event_type") == F.lit(event_type))
          .where(is_json_object("body"))
          .select("event_id", "event_time", "enqueued_at", "source",
                  parse_body(event_type).alias("b"))
          .where(F.col(f"b.{subject}").isNotNull()))
    if deduplicate:
        df = first_arrivals(df)
    cols = [body_field(event_type, c) for c in body_columns(event_type)]
    out = df.select("event_id", "event_time", "enqueued_at", "source", *cols)
    if event_type == LOAD_STATUS:
        out = out.withColumn("estimated_arrival",
                             F.expr("try_cast(estimated_arrival as timestamp)"))
    return out


def decode_envelopes(raw: DataFrame) -> DataFrame:
    """Envelopes of all types with their bodies, each parsed once.

    Adds ``canonical_type``, ``kind`` (the table an envelope belongs to: one of ``TABLE_NAMES`` or
    ``quarantine``), ``reason`` when rejected, and one struct per typed table, NULL but for the
    envelope's own type.  Only rejected envelopes keep ``partition_key`` and ``body``.
    """
    text = F.btrim(F.col("body"), F.lit(" \t\r\n"))
    df = raw.withColumn("canonical_type", canonical_type()).withColumn(
        "_object", F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False)))

    # Whole numbers read as such are quick to parse.  A body that doesn't fit this way has its text
    # in ``_unread`` and is read again by the general rules.
    def quick(et: str) -> Column:
        return F.from_json("body", f"{BODY_SCHEMAS[et]}, _unread string", {"columnNameOfCorruptRecord": "_unread"})

    df = df.withColumns({name: F.when(F.col("canonical_type") == et, quick(et)) for et, name in TABLE_NAMES.items()})

    def fits(et: str) -> Column:
        name = TABLE_NAMES[et]
        return F.col(f"{name}._unread").isNull() & F.col(f"{name}.{SUBJECT_ID[et]}").isNotNull()

    df = df.withColumn("_fits", F.col("_object") & F.coalesce(*[F.when(F.col("canonical_type") == et, fits(et)) for et in EVENT_TYPES], F.lit(False)))
    df = df.withColumn("_again", ~F.col("_fits") & F.col("canonical_type").isin(*EVENT_TYPES) & is_json_object())
    df = df.withColumns({f"_{name}": F.when(F.col("_again") & (F.col("canonical_type") == et), parse_body(et))
                         for et, name in TABLE_NAMES.items()})

    def whole(et: str) -> Column:
        name = TABLE_NAMES[et]
        fields = [body_field(et, c, f"_{name}") for c in body_columns(et)]
        return F.when(F.col("_fits"), F.col(name)).when(
            F.col(f"_{name}.{SUBJECT_ID[et]}").isNotNull(), F.struct(*fields, F.lit(None).cast("string").alias("_unread")))

    df = df.withColumns({name: whole(et) for et, name in TABLE_NAMES.items()})
    kind = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in TABLE_NAMES.values()], F.lit("quarantine"))
    df = df.withColumn("kind", kind)
    rejected = F.col("kind") == "quarantine"
    reason = (F.when(~F.col("canonical_type").isin(*EVENT_TYPES), F.lit("unknown_event_type"))
              .when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.col("_again"), F.lit("body_not_json_object"))
              .otherwise(F.lit("missing_subject_id")))
    return df.withColumns({"reason": F.when(rejected, reason), "partition_key": F.when(rejected, F.col("partition_key")),
                           "body": F.when(rejected, F.col("body"))}).drop("_object", "_fits", "_again", *[f"_{name}" for name in TABLE_NAMES.values()])


def body_values(event_type: str) -> list[Column]:
    """The typed fields of a decoded envelope, in output order."""
    name = TABLE_NAMES[event_type]
    values = {c: F.col(f"{name}.{c}") for c in body_columns(event_type)}
    if event_type == LOAD_STATUS:
        values["estimated_arrival"] = values["estimated_arrival"].try_cast("timestamp")
    return [v.alias(c) for c, v in values.items()]


def classify(raw: DataFrame) -> DataFrame:
    """Envelopes with their canonical type, outcome and, when rejected, the reason."""
    t = canonical_type("event_type")
    is_obj = is_json_object("body")
    subject = None
    for et in EVENT_TYPES:
        v = F.get_json_object(F.col("body"), f"$.{SUBJECT_ID[et]}")
        subject = F.when(t == F.lit(et), v) if subject is None else subject.when(t == F.lit(et), v)
    reason = (F.when(~t.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
              .when(F.col("body").isNull(), F.lit("null_body"))
              .when(~is_obj, F.lit("body_not_json_object"))
              .when(F.col("_subject").isNull(), F.lit("missing_subject_id")))
    return (raw.withColumn("canonical_type", t)
            .withColumn("_subject", F.when(is_obj, subject))
            .withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted"))
                        .otherwise(F.lit("rejected")))
            .drop("_subject"))
