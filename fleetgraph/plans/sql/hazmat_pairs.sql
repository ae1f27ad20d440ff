WITH l AS (SELECT DISTINCT load_id, load_number FROM loads WHERE strpos(required_endorsements, 'H') > 0),
d AS (SELECT DISTINCT driver_id, employee_id, first_name, last_name FROM drivers WHERE strpos(cdl_endorsements, 'H') > 0)
SELECT l.load_number, d.employee_id AS driver_id, d.first_name, d.last_name
FROM l CROSS JOIN d
ORDER BY load_number, driver_id, first_name, last_name
LIMIT 25
