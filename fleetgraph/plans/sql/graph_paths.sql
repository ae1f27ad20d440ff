SELECT s.customer_id AS start_id, d.driver_id AS end_id, count(*) AS paths
FROM (SELECT DISTINCT customer_id FROM shippers) s
JOIN (SELECT DISTINCT load_id, customer_id FROM loads) l USING (customer_id)
JOIN (SELECT DISTINCT trip_id, load_id, driver_id FROM trips WHERE trip_id IS NOT NULL) t USING (load_id)
JOIN (SELECT DISTINCT driver_id FROM drivers) d USING (driver_id)
GROUP BY ALL
