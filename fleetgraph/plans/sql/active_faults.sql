WITH first_arrival AS (
  SELECT * FROM fleet_events
  WHERE lower(trim(event_type)) = 'enginefaultevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.truck_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
typed AS (
  SELECT event_id, event_time, enqueued_at,
         json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.trip_id') AS trip_id,
         json_extract_string(body, '$.driver_id') AS driver_id,
         CASE WHEN json_type(body, '$.spn') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.spn') AS BIGINT) END AS spn,
         CASE WHEN json_type(body, '$.fmi') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.fmi') AS BIGINT) END AS fmi,
         json_extract_string(body, '$.fault_description') AS fault_description,
         json_extract_string(body, '$.severity') AS severity,
         CASE WHEN json_type(body, '$.occurrence_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.occurrence_count') AS BIGINT) END AS occurrence_count,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
         json_extract_string(body, '$.action') AS action
  FROM first_arrival
),
latest AS (
  SELECT * FROM typed WHERE spn IS NOT NULL AND fmi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY truck_id, spn, fmi ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT truck_id, spn, fmi, fault_description, severity, occurrence_count, event_time AS set_at
FROM latest WHERE lower(trim(action)) = 'set'
