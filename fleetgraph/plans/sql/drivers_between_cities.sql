WITH r AS (
  SELECT DISTINCT ro.route_id
  FROM routes ro
  JOIN terminals o ON ro.origin_terminal_id = o.terminal_id
  JOIN terminals d ON ro.destination_terminal_id = d.terminal_id
  WHERE (lower(trim(o.city)) = 'tastoville' AND lower(trim(d.city)) = 'morquinmont')
     OR (lower(trim(o.city)) = 'morquinmont' AND lower(trim(d.city)) = 'tastoville')
),
dr AS (SELECT DISTINCT driver_id, employee_id, first_name, last_name FROM drivers)
SELECT dr.driver_id, dr.employee_id, dr.first_name, dr.last_name, count(DISTINCT t.trip_id) AS trips
FROM trips t JOIN r ON t.route_id = r.route_id JOIN dr ON t.driver_id = dr.driver_id
GROUP BY dr.driver_id, dr.employee_id, dr.first_name, dr.last_name
