WITH t AS (SELECT DISTINCT trip_id, trip_number, driver_id, truck_id, route_id FROM trips),
d AS (SELECT DISTINCT driver_id, employee_id FROM drivers),
k AS (SELECT DISTINCT truck_id, truck_number FROM trucks),
r AS (SELECT DISTINCT route_id, route_name FROM routes)
SELECT t.trip_number, d.employee_id AS driver, k.truck_number AS truck, r.route_name AS route
FROM t JOIN d USING (driver_id) JOIN k USING (truck_id) JOIN r USING (route_id)
ORDER BY trip_number, driver, truck, route
LIMIT 25
