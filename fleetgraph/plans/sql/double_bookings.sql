WITH t AS (
  SELECT DISTINCT trip_id, truck_id, trailer_id, driver_id, coalesce(actual_departure, scheduled_departure) AS s,
         coalesce(actual_arrival, scheduled_arrival) AS e
  FROM trips WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled'
),
u AS (
  SELECT 'truck' AS resource, truck_id AS resource_id, trip_id, s, e FROM t
  UNION ALL SELECT 'trailer', trailer_id, trip_id, s, e FROM t
  UNION ALL SELECT 'driver', driver_id, trip_id, s, e FROM t
)
SELECT a.resource, a.resource_id, a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, b.s AS clash_start,
       (epoch_us(least(a.e, b.e)) - epoch_us(b.s)) / 3.6e9 AS clash_hours
FROM u a JOIN u b ON a.resource = b.resource AND a.resource_id = b.resource_id
WHERE a.s < a.e AND b.s < b.e AND a.s < b.e AND b.s < a.e AND (a.s < b.s OR (a.s = b.s AND a.trip_id < b.trip_id))
