WITH levels AS (
  SELECT trip_id, fuel_pct, lag(fuel_pct) OVER (PARTITION BY trip_id ORDER BY read_at, reading_id) AS before
  FROM (SELECT DISTINCT trip_id, reading_id, read_at, fuel_pct FROM fuel_readings WHERE fuel_pct BETWEEN 0 AND 100)
),
stops AS (SELECT trip_id, count(*) FILTER (WHERE fuel_pct > before) AS stops FROM levels GROUP BY trip_id),
driven AS (
  SELECT t.route_id, s.stops, CASE WHEN odometer_end >= odometer_start THEN odometer_end - odometer_start END AS miles,
         CASE WHEN actual_arrival >= actual_departure
              THEN (epoch_us(actual_arrival) - epoch_us(actual_departure)) / 3.6e9 END AS hours
  FROM (SELECT DISTINCT * FROM trips) t LEFT JOIN stops s ON s.trip_id = t.trip_id
  WHERE lower(trim(t.status)) = 'completed'
)
SELECT r.route_id, count(d.route_id) AS trips, avg(miles) AS mean_miles, avg(hours) AS mean_hours, avg(stops) AS mean_fuel_stops,
       avg(miles) - any_value(distance_miles) AS miles_off, avg(hours) - any_value(estimated_hours_with_stops) AS hours_off,
       avg(stops) - any_value(fuel_stops_recommended) AS fuel_stops_off
FROM (SELECT DISTINCT * FROM routes) r LEFT JOIN driven d ON d.route_id = r.route_id
GROUP BY r.route_id
