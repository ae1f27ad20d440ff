WITH r AS (SELECT DISTINCT route_id, route_name FROM routes)
SELECT r.route_id, r.route_name,
       (SELECT count(DISTINCT t.trip_id) FROM trips t
        WHERE t.route_id = r.route_id AND lower(trim(t.status)) = 'completed') AS completed_trips
FROM r
