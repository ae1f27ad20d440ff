WITH typed AS (
  SELECT DISTINCT event_id, event_time, json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.spn') || '-' || json_extract_string(body, '$.fmi') AS code,
         lower(trim(json_extract_string(body, '$.severity'))) AS severity,
         lower(trim(json_extract_string(body, '$.action'))) AS action
  FROM fleet_events
  WHERE lower(trim(event_type)) = 'enginefaultevent' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.truck_id') IS NOT NULL
    AND json_type(body, '$.spn') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.fmi') IN ('BIGINT', 'UBIGINT')
),
followed AS (
  SELECT *, lead(action) OVER w AS next_action, lead(event_time) OVER w AS next_time, lead(event_id) OVER w AS next_id
  FROM typed WINDOW w AS (PARTITION BY truck_id, code ORDER BY event_time, event_id)
)
SELECT coalesce(f.code, c.code) AS code, any_value(c.description) AS description, any_value(c.severity) AS severity,
       count(*) FILTER (WHERE f.action = 'set') AS sets,
       count(DISTINCT f.truck_id) FILTER (WHERE f.action = 'set') AS trucks,
       count(*) FILTER (WHERE f.action = 'set' AND f.next_id IS NULL) AS active_trucks,
       count(*) FILTER (WHERE f.action = 'set' AND f.severity <> lower(trim(c.severity))) AS severity_conflicts,
       avg((epoch_us(f.next_time) - epoch_us(f.event_time)) / 3.6e9)
         FILTER (WHERE f.action = 'set' AND f.next_action = 'cleared') AS mean_hours_to_clear
FROM followed f FULL JOIN fault_codes c ON c.code = f.code
GROUP BY 1
