SELECT DISTINCT t.trip_id AS src, t.truck_id AS dst
FROM trips t
WHERE t.trip_id IS NOT NULL AND t.truck_id IS NOT NULL
  AND t.truck_id IN (SELECT truck_id FROM trucks)
