WITH first_arrival AS (
  SELECT * FROM fleet_events
  WHERE lower(trim(event_type)) = 'hosstatuschangeevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.driver_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
typed AS (
  SELECT event_id, event_time, enqueued_at,
         json_extract_string(body, '$.driver_id') AS driver_id,
         json_extract_string(body, '$.trip_id') AS trip_id,
         json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.previous_status') AS previous_status,
         json_extract_string(body, '$.new_status') AS new_status,
         CASE WHEN json_type(body, '$.driving_hours_used') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.driving_hours_used') AS DOUBLE) END AS driving_hours_used,
         CASE WHEN json_type(body, '$.driving_hours_remaining') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.driving_hours_remaining') AS DOUBLE) END AS driving_hours_remaining,
         CASE WHEN json_type(body, '$.duty_hours_used') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.duty_hours_used') AS DOUBLE) END AS duty_hours_used,
         CASE WHEN json_type(body, '$.duty_hours_remaining') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.duty_hours_remaining') AS DOUBLE) END AS duty_hours_remaining,
         CASE WHEN json_type(body, '$.cycle_hours_used') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.cycle_hours_used') AS DOUBLE) END AS cycle_hours_used,
         CASE WHEN json_type(body, '$.cycle_hours_remaining') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.cycle_hours_remaining') AS DOUBLE) END AS cycle_hours_remaining,
         CASE WHEN json_type(body, '$.break_time_remaining_minutes') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.break_time_remaining_minutes') AS BIGINT) END AS break_time_remaining_minutes,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude
  FROM first_arrival
),
duty AS (
  SELECT driver_id, driving_hours_remaining, duty_hours_remaining FROM typed
  WHERE event_time <= TIMESTAMPTZ '2026-03-25 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_time DESC, event_id DESC) = 1
),
up AS (SELECT * FROM trips WHERE scheduled_departure > TIMESTAMPTZ '2026-03-25 00:00:00+00'),
req AS (SELECT DISTINCT trip_id, truck_id FROM up),
ti AS (SELECT DISTINCT trip_id, driver_id, lower(trim(status)) AS trip_status FROM up),
k AS (SELECT DISTINCT truck_id, lower(trim(status)) AS truck_status FROM trucks),
j AS (
  SELECT req.trip_id, req.truck_id, k.truck_status, ti.trip_status,
         duty.driving_hours_remaining, duty.duty_hours_remaining,
         k.truck_id IS NOT NULL AS known, duty.driver_id IS NOT NULL AS has_log
  FROM req LEFT JOIN ti ON req.trip_id = ti.trip_id
  LEFT JOIN k ON req.truck_id = k.truck_id
  LEFT JOIN duty ON ti.driver_id = duty.driver_id
),
b AS (
  SELECT *, list_filter([
      CASE WHEN NOT known THEN 'truck_unknown' END,
      CASE WHEN known AND truck_status IS DISTINCT FROM 'available' THEN 'truck_not_available' END,
      CASE WHEN trip_status IS DISTINCT FROM 'scheduled' THEN 'trip_not_scheduled' END,
      CASE WHEN NOT has_log THEN 'driver_log_unknown' END,
      CASE WHEN has_log AND driving_hours_remaining <= 0 THEN 'no_driving_hours' END,
      CASE WHEN has_log AND duty_hours_remaining <= 0 THEN 'no_duty_hours' END], lambda x: x IS NOT NULL) AS blockers
  FROM j
)
SELECT trip_id, truck_id, truck_status, trip_status, driving_hours_remaining, duty_hours_remaining,
       blockers, len(blockers) = 0 AS ready
FROM b
