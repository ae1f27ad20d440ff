WITH m AS (SELECT DISTINCT maintenance_event_id, truck_id, cost_usd FROM maintenance_events),
t AS (SELECT DISTINCT truck_id, make FROM trucks)
SELECT t.make, sum(m.cost_usd) AS total_maintenance_spend
FROM m JOIN t ON m.truck_id = t.truck_id
GROUP BY t.make
ORDER BY total_maintenance_spend DESC NULLS LAST, make ASC NULLS FIRST
