SELECT DISTINCT truck_id AS node_id, truck_id AS display, truck_number, vin, make, model, year,
       odometer_miles, fuel_capacity_gallons, status, home_terminal_id, next_maintenance_miles,
       next_maintenance_type, last_dot_inspection_date
FROM trucks WHERE truck_id IS NOT NULL
