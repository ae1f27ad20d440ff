WITH t AS (SELECT DISTINCT trip_id, load_id, actual_arrival FROM trips),
l AS (SELECT DISTINCT load_id, delivery_window_end FROM loads)
SELECT count(*) AS total_delivered,
       count(*) FILTER (WHERE t.actual_arrival <= l.delivery_window_end) AS on_time_count
FROM t JOIN l USING (load_id)
