WITH k AS (SELECT DISTINCT truck_id, truck_number FROM trucks)
SELECT k.truck_id, k.truck_number, count(DISTINCT s.service_ticket_id) AS critical_tickets,
       max(s.reported_at) AS last_reported_at
FROM service_tickets s JOIN k ON s.truck_id = k.truck_id
WHERE lower(trim(s.severity)) = 'critical'
  AND s.reported_at BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' - INTERVAL 90 DAY
                        AND TIMESTAMPTZ '2026-03-25 00:00:00+00'
GROUP BY k.truck_id, k.truck_number
