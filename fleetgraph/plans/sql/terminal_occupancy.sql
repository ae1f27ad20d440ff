-- The peak is looked for at the moments where a visit begins or a day does: only there can it rise.
WITH typed AS (
  SELECT DISTINCT event_id, event_time, json_extract_string(body, '$.truck_id') AS truck_id,
         json_extract_string(body, '$.terminal_id') AS terminal_id,
         lower(trim(json_extract_string(body, '$.geofence_event'))) AS kind
  FROM fleet_events
  WHERE lower(trim(event_type)) = 'geofenceevent' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.truck_id') IS NOT NULL
),
followed AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(event_time) OVER w AS next_time
  FROM typed WHERE terminal_id IS NOT NULL AND kind IN ('enter', 'exit')
  WINDOW w AS (PARTITION BY truck_id, terminal_id ORDER BY event_time, event_id)
),
visits AS (
  SELECT terminal_id, event_time AS entered, next_time AS departed
  FROM followed WHERE kind = 'enter' AND next_kind = 'exit' AND next_time > event_time
),
days AS (
  SELECT DISTINCT terminal_id, CAST(unnest(range(date_trunc('day', entered), departed, INTERVAL 1 DAY)) AS DATE) AS day FROM visits
),
moments AS (
  SELECT terminal_id, day, CAST(day AS TIMESTAMPTZ) AS at FROM days
  UNION SELECT terminal_id, CAST(entered AS DATE), entered FROM visits
),
counted AS (
  SELECT m.terminal_id, m.day, m.at, count(v.entered) AS inside
  FROM moments m LEFT JOIN visits v ON v.terminal_id = m.terminal_id AND v.entered <= m.at AND v.departed > m.at
  GROUP BY ALL
),
arrived AS (
  SELECT terminal_id, CAST(entered AS DATE) AS day, count(*) AS arrivals,
         avg((epoch_us(departed) - epoch_us(entered)) / 3.6e9) AS mean_hours
  FROM visits GROUP BY ALL
)
SELECT c.terminal_id, c.day, coalesce(any_value(a.arrivals), 0) AS arrivals, any_value(a.mean_hours) AS mean_hours,
       max(c.inside) AS peak_trucks, any_value(t.capacity_trucks) AS capacity_trucks,
       max(c.inside) > any_value(t.capacity_trucks) AS over_capacity
FROM counted c LEFT JOIN arrived a USING (terminal_id, day) LEFT JOIN terminals t USING (terminal_id)
GROUP BY c.terminal_id, c.day
