SELECT count(DISTINCT truck_id) AS trucks_in_maintenance
FROM trucks WHERE lower(trim(status)) = 'maintenance'
