WITH t AS (SELECT DISTINCT trip_id, route_id, load_id, actual_arrival FROM trips WHERE actual_arrival IS NOT NULL),
l AS (SELECT DISTINCT load_id, delivery_window_end FROM loads),
r AS (SELECT DISTINCT route_id, route_name FROM routes),
per AS (
  SELECT t.route_id, count(*) AS delivered_trips,
         count(*) FILTER (WHERE t.actual_arrival <= l.delivery_window_end) AS on_time_trips
  FROM t JOIN l USING (load_id) GROUP BY t.route_id
)
SELECT per.route_id, r.route_name, delivered_trips, on_time_trips,
       100.0 * on_time_trips / delivered_trips AS on_time_pct
FROM per JOIN r USING (route_id)
