WITH t AS (SELECT DISTINCT trip_id, driver_id, route_id FROM trips WHERE lower(trim(status)) = 'completed'),
r AS (SELECT DISTINCT route_id, distance_miles FROM routes),
per AS (
  SELECT t.driver_id, count(*) AS n, sum(r.distance_miles) AS d
  FROM t LEFT JOIN r USING (route_id) GROUP BY t.driver_id
),
dr AS (SELECT DISTINCT driver_id, employee_id FROM drivers)
SELECT dr.driver_id, dr.employee_id, coalesce(per.n, 0) AS completed_trips,
       coalesce(per.d, 0.0)::DOUBLE AS total_distance_miles
FROM dr LEFT JOIN per USING (driver_id)
