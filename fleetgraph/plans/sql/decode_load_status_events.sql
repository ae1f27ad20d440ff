WITH first_arrival AS (
  SELECT * FROM fleet_events
  WHERE lower(trim(event_type)) = 'loadstatusevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.load_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
typed AS (
  SELECT event_id, event_time, enqueued_at,
         json_extract_string(body, '$.load_id') AS load_id,
         json_extract_string(body, '$.trip_id') AS trip_id,
         json_extract_string(body, '$.customer_id') AS customer_id,
         json_extract_string(body, '$.load_number') AS load_number,
         json_extract_string(body, '$.previous_status') AS previous_status,
         json_extract_string(body, '$.new_status') AS new_status,
         json_extract_string(body, '$.terminal_id') AS terminal_id,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
         TRY_CAST(json_extract_string(body, '$.estimated_arrival') AS TIMESTAMPTZ) AS estimated_arrival,
         json_extract_string(body, '$.notes') AS notes
  FROM first_arrival
)
SELECT event_id, event_time, load_id, trip_id, customer_id, load_number, previous_status, new_status, terminal_id, latitude, longitude, estimated_arrival, notes
FROM typed
