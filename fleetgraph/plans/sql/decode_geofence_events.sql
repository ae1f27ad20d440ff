WITH first_arrival AS (
  SELECT * FROM fleet_events
  WHERE lower(trim(event_type)) = 'geofenceevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.truck_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
typed AS (
  SELECT event_id, event_time, enqueued_at,
         json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.trip_id') AS trip_id,
         json_extract_string(body, '$.driver_id') AS driver_id,
         json_extract_string(body, '$.terminal_id') AS terminal_id,
         json_extract_string(body, '$.terminal_name') AS terminal_name,
         json_extract_string(body, '$.geofence_event') AS geofence_event,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude
  FROM first_arrival
)
SELECT event_id, event_time, truck_id, trip_id, driver_id, terminal_id, terminal_name, geofence_event, latitude, longitude
FROM typed
