WITH first_arrival AS (
  SELECT * FROM fleet_events
  WHERE lower(trim(event_type)) = 'telemetryevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.truck_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
typed AS (
  SELECT event_id, event_time, enqueued_at,
         json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.trip_id') AS trip_id,
         json_extract_string(body, '$.driver_id') AS driver_id,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN json_type(body, '$.speed_mph') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.speed_mph') AS DOUBLE) END AS speed_mph,
         CASE WHEN json_type(body, '$.heading_degrees') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.heading_degrees') AS BIGINT) END AS heading_degrees,
         CASE WHEN json_type(body, '$.fuel_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.fuel_pct') AS DOUBLE) END AS fuel_pct,
         CASE WHEN json_type(body, '$.engine_temp_f') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.engine_temp_f') AS BIGINT) END AS engine_temp_f,
         CASE WHEN json_type(body, '$.oil_pressure_psi') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.oil_pressure_psi') AS BIGINT) END AS oil_pressure_psi,
         CASE WHEN json_type(body, '$.odometer_miles') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.odometer_miles') AS BIGINT) END AS odometer_miles,
         CASE WHEN json_type(body, '$.engine_rpm') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.engine_rpm') AS BIGINT) END AS engine_rpm,
         CASE WHEN json_type(body, '$.ambient_temp_f') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.ambient_temp_f') AS BIGINT) END AS ambient_temp_f,
         CASE WHEN json_type(body, '$.def_level_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.def_level_pct') AS DOUBLE) END AS def_level_pct
  FROM first_arrival
)
SELECT event_id, event_time, enqueued_at, truck_id, trip_id, driver_id, latitude, longitude, speed_mph, heading_degrees, fuel_pct, engine_temp_f, oil_pressure_psi, odometer_miles, engine_rpm, ambient_temp_f, def_level_pct
FROM typed
