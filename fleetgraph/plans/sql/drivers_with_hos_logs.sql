WITH duty AS (
  SELECT DISTINCT json_extract_string(body, '$.driver_id') AS driver_id
  FROM fleet_events
  WHERE lower(trim(event_type)) = 'hosstatuschangeevent'
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.driver_id') IS NOT NULL
)
SELECT DISTINCT d.first_name, d.last_name, d.employee_id
FROM drivers d WHERE d.driver_id IN (SELECT driver_id FROM duty)
ORDER BY first_name, last_name, employee_id
LIMIT 20
