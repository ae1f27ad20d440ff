WITH k AS (SELECT DISTINCT truck_id, make FROM trucks),
m AS (SELECT DISTINCT maintenance_event_id, truck_id, cost_usd FROM maintenance_events),
t AS (
  SELECT DISTINCT trip_id, truck_id,
         CASE WHEN odometer_end - odometer_start >= 0 THEN odometer_end - odometer_start END AS miles
  FROM trips WHERE lower(trim(status)) = 'completed'
),
c AS (SELECT k.make, sum(m.cost_usd) AS cost FROM m JOIN k USING (truck_id) GROUP BY k.make),
mi AS (SELECT k.make, sum(t.miles) AS miles FROM t JOIN k USING (truck_id) GROUP BY k.make),
makes AS (SELECT DISTINCT make FROM k)
SELECT makes.make, coalesce(c.cost, 0.0) AS maintenance_cost, coalesce(mi.miles, 0)::BIGINT AS trip_miles,
       CASE WHEN coalesce(mi.miles, 0) = 0 THEN NULL
            ELSE coalesce(c.cost, 0.0) / (mi.miles / 10000.0) END AS cost_per_10k_miles
FROM makes
LEFT JOIN c ON c.make IS NOT DISTINCT FROM makes.make
LEFT JOIN mi ON mi.make IS NOT DISTINCT FROM makes.make
