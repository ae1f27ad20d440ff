SELECT 'cq01' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT
  (SELECT count(DISTINCT terminal_id) FROM terminals)
  + (SELECT count(DISTINCT truck_id) FROM trucks)
  + (SELECT count(DISTINCT trailer_id) FROM trailers)
  + (SELECT count(DISTINCT driver_id) FROM drivers)
  + (SELECT count(DISTINCT customer_id) FROM shippers)
  + (SELECT count(DISTINCT route_id) FROM routes)
  + (SELECT count(DISTINCT load_id) FROM loads)
  + (SELECT count(DISTINCT trip_id) FROM trips)
  + (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events)
  + (SELECT count(DISTINCT service_ticket_id) FROM service_tickets) AS total_nodes) q) AS row_count, 'total_nodes' AS columns
UNION ALL
SELECT 'cq02' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT te.name AS terminal_name, count(DISTINCT tr.truck_id) AS truck_count
FROM trucks tr JOIN terminals te ON tr.home_terminal_id = te.terminal_id
GROUP BY te.name
ORDER BY truck_count DESC, terminal_name ASC) q) AS row_count, 'terminal_name, truck_count' AS columns
UNION ALL
SELECT 'cq03' AS query_id, 'passed' AS status, (SELECT count(*) FROM (WITH duty AS (
  SELECT DISTINCT json_extract_string(body, '$.driver_id') AS driver_id
  FROM fleet_events
  WHERE lower(trim(event_type)) = 'hosstatuschangeevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.driver_id') IS NOT NULL
)
SELECT DISTINCT d.first_name, d.last_name, d.employee_id
FROM drivers d WHERE d.driver_id IN (SELECT driver_id FROM duty)
ORDER BY first_name, last_name, employee_id
LIMIT 20) q) AS row_count, 'first_name, last_name, employee_id' AS columns
UNION ALL
SELECT 'cq04' AS query_id, 'passed' AS status, (SELECT count(*) FROM (WITH t AS (SELECT DISTINCT trip_id, trip_number, driver_id, truck_id, route_id FROM trips),
d AS (SELECT DISTINCT driver_id, employee_id FROM drivers),
k AS (SELECT DISTINCT truck_id, truck_number FROM trucks),
r AS (SELECT DISTINCT route_id, route_name FROM routes)
SELECT t.trip_number, d.employee_id AS driver, k.truck_number AS truck, r.route_name AS route
FROM t JOIN d USING (driver_id) JOIN k USING (truck_id) JOIN r USING (route_id)
ORDER BY trip_number, driver, truck, route
LIMIT 25) q) AS row_count, 'trip_number, driver, truck, route' AS columns
UNION ALL
SELECT 'cq05' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT s.industry, count(DISTINCT l.load_id) AS load_count
FROM loads l JOIN shippers s ON l.customer_id = s.customer_id
GROUP BY s.industry
ORDER BY load_count DESC, industry ASC NULLS FIRST) q) AS row_count, 'industry, load_count' AS columns
UNION ALL
SELECT 'cq06' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT r.route_name, count(DISTINCT t.trip_id) AS trip_count
FROM trips t JOIN routes r ON t.route_id = r.route_id
GROUP BY r.route_name
ORDER BY trip_count DESC, route_name ASC) q) AS row_count, 'route_name, trip_count' AS columns
UNION ALL
SELECT 'cq07' AS query_id, 'passed' AS status, (SELECT count(*) FROM (WITH m AS (SELECT DISTINCT maintenance_event_id, truck_id, cost_usd FROM maintenance_events),
t AS (SELECT DISTINCT truck_id, make FROM trucks)
SELECT t.make, sum(m.cost_usd) AS total_maintenance_spend
FROM m JOIN t ON m.truck_id = t.truck_id
GROUP BY t.make
ORDER BY total_maintenance_spend DESC NULLS LAST, make ASC NULLS FIRST) q) AS row_count, 'make, total_maintenance_spend' AS columns
UNION ALL
SELECT 'cq08' AS query_id, 'passed' AS status, (SELECT count(*) FROM (WITH l AS (SELECT DISTINCT load_id, load_number FROM loads WHERE strpos(required_endorsements, 'H') > 0),
d AS (SELECT DISTINCT driver_id, employee_id, first_name, last_name FROM drivers WHERE strpos(cdl_endorsements, 'H') > 0)
SELECT l.load_number, d.employee_id AS driver_id, d.first_name, d.last_name
FROM l CROSS JOIN d
ORDER BY load_number, driver_id, first_name, last_name
LIMIT 25) q) AS row_count, 'load_number, driver_id, first_name, last_name' AS columns
UNION ALL
SELECT 'cq09' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT DISTINCT t.truck_number, t.make, t.model
FROM trucks t
WHERE t.truck_id IN (SELECT truck_id FROM service_tickets WHERE lower(trim(severity)) = 'critical')
ORDER BY truck_number NULLS FIRST, make NULLS FIRST, model NULLS FIRST
LIMIT 25) q) AS row_count, 'truck_number, make, model' AS columns
UNION ALL
SELECT 'cq10' AS query_id, 'passed' AS status, (SELECT count(*) FROM (WITH t AS (SELECT DISTINCT trip_id, load_id, actual_arrival FROM trips),
l AS (SELECT DISTINCT load_id, delivery_window_end FROM loads)
SELECT count(*) AS total_delivered,
       count(*) FILTER (WHERE t.actual_arrival <= l.delivery_window_end) AS on_time_count
FROM t JOIN l USING (load_id)) q) AS row_count, 'total_delivered, on_time_count' AS columns
UNION ALL
SELECT 'cq11' AS query_id, 'passed' AS status, (SELECT count(*) FROM (SELECT DISTINCT t.truck_number, t.make, t.model
FROM trucks t
WHERE NOT EXISTS (SELECT 1 FROM maintenance_events m WHERE m.truck_id = t.truck_id)
ORDER BY truck_number NULLS FIRST, make NULLS FIRST, model NULLS FIRST
LIMIT 25) q) AS row_count, 'truck_number, make, model' AS columns
