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
),
r AS (
  SELECT trip_id, truck_id, event_id, event_time, fuel_pct,
         lag(fuel_pct) OVER (PARTITION BY trip_id, truck_id ORDER BY event_time, event_id) AS prev
  FROM typed WHERE trip_id IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
),
per AS (
  SELECT trip_id, truck_id, coalesce(sum(greatest(prev - fuel_pct, 0.0)), 0.0) AS fuel_used_pct
  FROM r GROUP BY trip_id, truck_id
),
k AS (SELECT DISTINCT truck_id, fuel_capacity_gallons FROM trucks),
fuel AS (
  SELECT per.trip_id, per.truck_id, per.fuel_used_pct / 100.0 * k.fuel_capacity_gallons AS gallons
  FROM per LEFT JOIN k ON per.truck_id = k.truck_id
),
recent AS (
  SELECT DISTINCT trip_id, truck_id,
         CASE WHEN odometer_end - odometer_start >= 0 THEN odometer_end - odometer_start END AS miles
  FROM trips
  WHERE lower(trim(status)) = 'completed'
    AND actual_arrival BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' - INTERVAL 30 DAY
                           AND TIMESTAMPTZ '2026-03-25 00:00:00+00'
),
j AS (
  SELECT recent.trip_id, recent.miles, fuel.gallons
  FROM recent LEFT JOIN fuel ON recent.trip_id = fuel.trip_id AND recent.truck_id = fuel.truck_id
)
SELECT count(*) AS recent_trips,
       count(*) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL) AS trips_used,
       CAST(sum(miles) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL) AS BIGINT) AS miles,
       sum(gallons) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL) AS gallons,
       CASE WHEN coalesce(sum(gallons) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(miles) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL)
                 / sum(gallons) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL) END AS mpg,
       count(*) FILTER (WHERE miles IS NOT NULL AND gallons IS NOT NULL) > 0 AS fuel_available
FROM j
