SELECT t.trip_id, l.load_id, l.load_number, l.delivery_window_end, k.truck_number, s.name AS customer_name,
       count(DISTINCT x.service_ticket_id) AS critical_tickets,
       (epoch_us(l.delivery_window_end) - epoch_us(TIMESTAMPTZ '2026-03-25 00:00:00+00')) / 3.6e9 AS hours_left
FROM (SELECT DISTINCT * FROM trips) t
JOIN (SELECT DISTINCT truck_id, truck_number FROM trucks) k ON k.truck_id = t.truck_id
JOIN (SELECT DISTINCT load_id, load_number, delivery_window_end, customer_id FROM loads) l ON l.load_id = t.load_id
LEFT JOIN (SELECT DISTINCT customer_id, name FROM shippers) s ON s.customer_id = l.customer_id
JOIN service_tickets x ON x.truck_id = t.truck_id
WHERE lower(trim(t.status)) IN ('scheduled', 'in_progress') AND lower(trim(x.severity)) = 'critical'
  AND lower(trim(x.status)) NOT IN ('resolved', 'closed')
  AND x.reported_at <= TIMESTAMPTZ '2026-03-25 00:00:00+00'
GROUP BY ALL
