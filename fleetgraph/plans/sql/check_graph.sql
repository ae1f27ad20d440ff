SELECT 'repeated_key' AS check_name, 'terminals' AS subject, (SELECT count(*) FROM (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL GROUP BY terminal_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'trucks' AS subject, (SELECT count(*) FROM (SELECT truck_id FROM trucks WHERE truck_id IS NOT NULL GROUP BY truck_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'trailers' AS subject, (SELECT count(*) FROM (SELECT trailer_id FROM trailers WHERE trailer_id IS NOT NULL GROUP BY trailer_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'drivers' AS subject, (SELECT count(*) FROM (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'shippers' AS subject, (SELECT count(*) FROM (SELECT customer_id FROM shippers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'routes' AS subject, (SELECT count(*) FROM (SELECT route_id FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'loads' AS subject, (SELECT count(*) FROM (SELECT load_id FROM loads WHERE load_id IS NOT NULL GROUP BY load_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'trips' AS subject, (SELECT count(*) FROM (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'maintenance_events' AS subject, (SELECT count(*) FROM (SELECT maintenance_event_id FROM maintenance_events WHERE maintenance_event_id IS NOT NULL GROUP BY maintenance_event_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'repeated_key' AS check_name, 'service_tickets' AS subject, (SELECT count(*) FROM (SELECT service_ticket_id FROM service_tickets WHERE service_ticket_id IS NOT NULL GROUP BY service_ticket_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'null_reference', 'truck_home_terminal', (SELECT count(DISTINCT truck_id) FROM trucks WHERE home_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'truck_home_terminal', (SELECT count(DISTINCT truck_id) FROM trucks WHERE home_terminal_id IS NOT NULL AND home_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trailer_home_terminal', (SELECT count(DISTINCT trailer_id) FROM trailers WHERE home_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trailer_home_terminal', (SELECT count(DISTINCT trailer_id) FROM trailers WHERE home_terminal_id IS NOT NULL AND home_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'driver_home_terminal', (SELECT count(DISTINCT driver_id) FROM drivers WHERE home_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'driver_home_terminal', (SELECT count(DISTINCT driver_id) FROM drivers WHERE home_terminal_id IS NOT NULL AND home_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'route_origin_terminal', (SELECT count(DISTINCT route_id) FROM routes WHERE origin_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'route_origin_terminal', (SELECT count(DISTINCT route_id) FROM routes WHERE origin_terminal_id IS NOT NULL AND origin_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'route_destination_terminal', (SELECT count(DISTINCT route_id) FROM routes WHERE destination_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'route_destination_terminal', (SELECT count(DISTINCT route_id) FROM routes WHERE destination_terminal_id IS NOT NULL AND destination_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'load_customer', (SELECT count(DISTINCT load_id) FROM loads WHERE customer_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'load_customer', (SELECT count(DISTINCT load_id) FROM loads WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shippers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'load_pickup_terminal', (SELECT count(DISTINCT load_id) FROM loads WHERE pickup_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'load_pickup_terminal', (SELECT count(DISTINCT load_id) FROM loads WHERE pickup_terminal_id IS NOT NULL AND pickup_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'load_delivery_terminal', (SELECT count(DISTINCT load_id) FROM loads WHERE delivery_terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'load_delivery_terminal', (SELECT count(DISTINCT load_id) FROM loads WHERE delivery_terminal_id IS NOT NULL AND delivery_terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trip_driver', (SELECT count(DISTINCT trip_id) FROM trips WHERE driver_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trip_driver', (SELECT count(DISTINCT trip_id) FROM trips WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trip_truck', (SELECT count(DISTINCT trip_id) FROM trips WHERE truck_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trip_truck', (SELECT count(DISTINCT trip_id) FROM trips WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM trucks WHERE truck_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trip_trailer', (SELECT count(DISTINCT trip_id) FROM trips WHERE trailer_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trip_trailer', (SELECT count(DISTINCT trip_id) FROM trips WHERE trailer_id IS NOT NULL AND trailer_id NOT IN (SELECT trailer_id FROM trailers WHERE trailer_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trip_load', (SELECT count(DISTINCT trip_id) FROM trips WHERE load_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trip_load', (SELECT count(DISTINCT trip_id) FROM trips WHERE load_id IS NOT NULL AND load_id NOT IN (SELECT load_id FROM loads WHERE load_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'trip_route', (SELECT count(DISTINCT trip_id) FROM trips WHERE route_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'trip_route', (SELECT count(DISTINCT trip_id) FROM trips WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'maintenance_event_truck', (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events WHERE truck_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'maintenance_event_truck', (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM trucks WHERE truck_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'maintenance_event_terminal', (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events WHERE terminal_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'maintenance_event_terminal', (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'service_ticket_truck', (SELECT count(DISTINCT service_ticket_id) FROM service_tickets WHERE truck_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'service_ticket_truck', (SELECT count(DISTINCT service_ticket_id) FROM service_tickets WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM trucks WHERE truck_id IS NOT NULL))
UNION ALL SELECT 'null_reference', 'service_ticket_trip', (SELECT count(DISTINCT service_ticket_id) FROM service_tickets WHERE trip_id IS NULL)
UNION ALL SELECT 'dangling_reference', 'service_ticket_trip', (SELECT count(DISTINCT service_ticket_id) FROM service_tickets WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL))
