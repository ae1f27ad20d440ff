WITH s AS (SELECT DISTINCT customer_id, name FROM shippers)
SELECT s.customer_id, s.name, count(DISTINCT l.load_id) AS in_transit_loads
FROM s JOIN loads l ON l.customer_id = s.customer_id
WHERE lower(trim(l.status)) = 'in_transit'
GROUP BY s.customer_id, s.name
