SELECT t.driver_id AS src, t.truck_id AS dst, count(DISTINCT t.trip_id) AS trips
FROM trips t
WHERE t.driver_id IN (SELECT driver_id FROM drivers)
  AND t.truck_id IN (SELECT truck_id FROM trucks)
GROUP BY t.driver_id, t.truck_id
