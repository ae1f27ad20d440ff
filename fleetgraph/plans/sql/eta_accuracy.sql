WITH estimates AS (
  SELECT DISTINCT event_id, event_time, json_extract_string(body, '$.load_id') AS load_id,
         TRY_CAST(json_extract_string(body, '$.estimated_arrival') AS TIMESTAMPTZ) AS estimated_arrival
  FROM fleet_events
  WHERE lower(trim(event_type)) = 'loadstatusevent' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arrivals AS (SELECT load_id, max(actual_arrival) AS arrival FROM trips WHERE actual_arrival IS NOT NULL GROUP BY load_id),
errors AS (
  SELECT load_id, (epoch_us(arrival) - epoch_us(event_time)) // 86400000000 AS days_ahead,
         (epoch_us(arrival) - epoch_us(estimated_arrival)) / 3.6e9 AS error
  FROM estimates JOIN arrivals USING (load_id)
  WHERE estimated_arrival IS NOT NULL AND event_time < arrival
)
SELECT days_ahead, count(*) AS estimates, count(DISTINCT load_id) AS loads, avg(error) AS mean_error_hours,
       avg(abs(error)) AS mean_abs_error_hours, avg(CASE WHEN error > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM errors GROUP BY days_ahead
