SELECT r.route_name, count(DISTINCT t.trip_id) AS trip_count
FROM trips t JOIN routes r ON t.route_id = r.route_id
GROUP BY r.route_name
ORDER BY trip_count DESC, route_name ASC
