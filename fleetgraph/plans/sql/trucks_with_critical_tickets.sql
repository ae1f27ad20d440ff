SELECT DISTINCT t.truck_number, t.make, t.model
FROM trucks t
WHERE t.truck_id IN (SELECT truck_id FROM service_tickets WHERE lower(trim(severity)) = 'critical')
ORDER BY truck_number NULLS FIRST, make NULLS FIRST, model NULLS FIRST
LIMIT 25
