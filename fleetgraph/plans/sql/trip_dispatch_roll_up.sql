WITH t AS (SELECT DISTINCT trip_id, trip_number, status, driver_id, truck_id, trailer_id, route_id FROM trips),
d AS (SELECT DISTINCT driver_id, first_name, last_name FROM drivers),
k AS (SELECT DISTINCT truck_id, truck_number FROM trucks),
x AS (SELECT DISTINCT trailer_id, trailer_number FROM trailers),
r AS (SELECT DISTINCT route_id, route_name FROM routes)
SELECT t.trip_id, t.trip_number, t.status,
       trim(d.first_name) || ' ' || trim(d.last_name) AS driver_name,
       k.truck_number, x.trailer_number, r.route_name
FROM t JOIN d USING (driver_id) JOIN k USING (truck_id) JOIN x USING (trailer_id) JOIN r USING (route_id)
