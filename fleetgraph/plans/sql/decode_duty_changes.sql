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
)
SELECT event_id, event_time, driver_id, trip_id, truck_id, previous_status, new_status, driving_hours_used, driving_hours_remaining, duty_hours_used, duty_hours_remaining, cycle_hours_used, cycle_hours_remaining, break_time_remaining_minutes, latitude, longitude
FROM typed
