SELECT DISTINCT driver_id, employee_id, first_name, last_name, cdl_expiration_date,
       CAST(cdl_expiration_date - DATE '2026-03-25' AS INTEGER) AS days_left
FROM drivers
WHERE cdl_expiration_date BETWEEN DATE '2026-03-25' AND DATE '2026-03-25' + INTERVAL 90 DAY
