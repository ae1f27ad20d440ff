WITH legs AS (
  SELECT t.truck_id, t.trip_id, t.actual_departure, r.distance_miles, o.terminal_id AS pickup, o.latitude AS lat, o.longitude AS lon,
         lag(d.terminal_id) OVER w AS delivery, lag(d.latitude) OVER w AS from_lat, lag(d.longitude) OVER w AS from_lon
  FROM (SELECT DISTINCT trip_id, truck_id, route_id, status, actual_departure FROM trips) t
  JOIN (SELECT DISTINCT * FROM routes) r USING (route_id)
  JOIN (SELECT DISTINCT * FROM terminals) o ON o.terminal_id = r.origin_terminal_id
  JOIN (SELECT DISTINCT * FROM terminals) d ON d.terminal_id = r.destination_terminal_id
  WHERE lower(trim(t.status)) = 'completed' AND t.truck_id IS NOT NULL AND t.actual_departure IS NOT NULL
  WINDOW w AS (PARTITION BY t.truck_id ORDER BY t.actual_departure, t.trip_id)
),
runs AS (
  SELECT truck_id, distance_miles,
         CASE WHEN delivery <> pickup THEN 2 * 3958.8 * asin(least(1.0, sqrt(
           pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(from_lat)) * pow(sin(radians(lon - from_lon) / 2), 2)))) END AS run
  FROM legs
),
sums AS (
  SELECT truck_id, count(*) AS trips, coalesce(sum(distance_miles), 0) AS loaded_miles, coalesce(sum(run), 0) AS empty_miles
  FROM runs GROUP BY truck_id
)
SELECT *, CASE WHEN loaded_miles + empty_miles <> 0 THEN empty_miles / (loaded_miles + empty_miles) END AS empty_share FROM sums
