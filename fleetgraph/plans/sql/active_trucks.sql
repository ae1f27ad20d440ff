WITH k AS (SELECT DISTINCT truck_id, lower(trim(status)) AS s FROM trucks),
o AS (SELECT DISTINCT truck_id FROM trips WHERE lower(trim(status)) <> 'completed')
SELECT 'available' AS reading, count(*) FILTER (WHERE s = 'available') AS trucks FROM k
UNION ALL SELECT 'en_route', count(*) FILTER (WHERE s = 'en_route') FROM k
UNION ALL SELECT 'not_out_of_service', count(*) FILTER (WHERE s IS DISTINCT FROM 'out_of_service') FROM k
UNION ALL SELECT 'on_open_trip', count(*) FILTER (WHERE truck_id IN (SELECT truck_id FROM o)) FROM k
