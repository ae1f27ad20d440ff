WITH readings AS (
  SELECT DISTINCT * FROM fuel_readings
  WHERE truck_id IS NOT NULL AND trip_id IS NOT NULL AND odometer_miles IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
),
falls AS (
  SELECT *, greatest(lag(fuel_pct) OVER (PARTITION BY truck_id, trip_id ORDER BY read_at, reading_id) - fuel_pct, 0) AS fall
  FROM readings
),
burns AS (
  SELECT truck_id, trip_id, max(odometer_miles) - min(odometer_miles) AS miles, coalesce(sum(fall), 0) AS used,
         coalesce(sum(fall), 0) / nullif(max(odometer_miles) - min(odometer_miles), 0) AS burn
  FROM falls GROUP BY ALL HAVING max(odometer_miles) > min(odometer_miles)
),
usual AS (SELECT truck_id, median(burn) AS usual_burn FROM burns GROUP BY truck_id HAVING count(*) >= 4 AND median(burn) > 0)
SELECT b.truck_id, b.trip_id, b.miles, b.used AS fuel_used_pct, b.burn, u.usual_burn,
       CASE WHEN b.burn > u.usual_burn THEN 'high' ELSE 'low' END AS direction,
       (b.used - u.usual_burn * b.miles) / 100 * t.fuel_capacity_gallons AS excess_gallons
FROM burns b JOIN usual u USING (truck_id)
LEFT JOIN (SELECT DISTINCT truck_id, fuel_capacity_gallons FROM trucks) t USING (truck_id)
WHERE b.burn / u.usual_burn > 1.5 OR b.burn / u.usual_burn < 0.5
