SELECT DISTINCT t.truck_number, t.make, t.model
FROM trucks t
WHERE NOT EXISTS (SELECT 1 FROM maintenance_events m WHERE m.truck_id = t.truck_id)
ORDER BY truck_number NULLS FIRST, make NULLS FIRST, model NULLS FIRST
LIMIT 25
