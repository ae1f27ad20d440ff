WITH l AS (
  SELECT DISTINCT load_id, load_number, pickup_window_end, delivery_window_end
  FROM loads WHERE lower(trim(status)) <> 'cancelled'
),
p AS (
  SELECT load_id,
         bool_or(actual_departure <= TIMESTAMPTZ '2026-03-25 00:00:00+00') AS picked,
         bool_or(actual_arrival <= TIMESTAMPTZ '2026-03-25 00:00:00+00') AS delivered,
         bool_or(actual_arrival > scheduled_arrival) AS late
  FROM trips GROUP BY load_id
),
f AS (
  SELECT l.load_id, l.load_number,
         l.pickup_window_end < TIMESTAMPTZ '2026-03-25 00:00:00+00' AND NOT coalesce(p.picked, false) AS pickup_missed,
         l.delivery_window_end < TIMESTAMPTZ '2026-03-25 00:00:00+00' AND NOT coalesce(p.delivered, false) AS delivery_missed,
         coalesce(p.late, false) AS arrived_late
  FROM l LEFT JOIN p USING (load_id)
)
SELECT * FROM f WHERE pickup_missed OR delivery_missed OR arrived_late
