WITH t AS (
  SELECT DISTINCT trip_id, load_id, actual_arrival FROM trips
  WHERE actual_arrival >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND actual_arrival < TIMESTAMPTZ '2026-04-01 00:00:00+00'
),
l AS (SELECT DISTINCT load_id, delivery_window_end FROM loads),
c AS (
  SELECT count(*) AS trips,
         count(*) FILTER (WHERE t.actual_arrival <= l.delivery_window_end) AS on_time
  FROM t JOIN l USING (load_id)
)
SELECT 'delivery' AS basis, trips, on_time,
       CASE WHEN trips = 0 THEN NULL ELSE 100.0 * on_time / trips END AS on_time_pct
FROM c
