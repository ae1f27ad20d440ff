SELECT 'terminals' AS element, 'node' AS kind, count(DISTINCT terminal_id) AS elements FROM terminals
UNION ALL SELECT 'trucks' AS element, 'node' AS kind, count(DISTINCT truck_id) AS elements FROM trucks
UNION ALL SELECT 'trailers' AS element, 'node' AS kind, count(DISTINCT trailer_id) AS elements FROM trailers
UNION ALL SELECT 'drivers' AS element, 'node' AS kind, count(DISTINCT driver_id) AS elements FROM drivers
UNION ALL SELECT 'shippers' AS element, 'node' AS kind, count(DISTINCT customer_id) AS elements FROM shippers
UNION ALL SELECT 'routes' AS element, 'node' AS kind, count(DISTINCT route_id) AS elements FROM routes
UNION ALL SELECT 'loads' AS element, 'node' AS kind, count(DISTINCT load_id) AS elements FROM loads
UNION ALL SELECT 'trips' AS element, 'node' AS kind, count(DISTINCT trip_id) AS elements FROM trips
UNION ALL SELECT 'maintenance_events' AS element, 'node' AS kind, count(DISTINCT maintenance_event_id) AS elements FROM maintenance_events
UNION ALL SELECT 'service_tickets' AS element, 'node' AS kind, count(DISTINCT service_ticket_id) AS elements FROM service_tickets
UNION ALL SELECT 'truck_home_terminal', 'edge', count(*) FROM (SELECT DISTINCT truck_id, home_terminal_id FROM trucks WHERE truck_id IS NOT NULL AND home_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'trailer_home_terminal', 'edge', count(*) FROM (SELECT DISTINCT trailer_id, home_terminal_id FROM trailers WHERE trailer_id IS NOT NULL AND home_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'driver_home_terminal', 'edge', count(*) FROM (SELECT DISTINCT driver_id, home_terminal_id FROM drivers WHERE driver_id IS NOT NULL AND home_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'route_origin_terminal', 'edge', count(*) FROM (SELECT DISTINCT route_id, origin_terminal_id FROM routes WHERE route_id IS NOT NULL AND origin_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'route_destination_terminal', 'edge', count(*) FROM (SELECT DISTINCT route_id, destination_terminal_id FROM routes WHERE route_id IS NOT NULL AND destination_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'load_customer', 'edge', count(*) FROM (SELECT DISTINCT load_id, customer_id FROM loads WHERE load_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM shippers))
UNION ALL SELECT 'load_pickup_terminal', 'edge', count(*) FROM (SELECT DISTINCT load_id, pickup_terminal_id FROM loads WHERE load_id IS NOT NULL AND pickup_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'load_delivery_terminal', 'edge', count(*) FROM (SELECT DISTINCT load_id, delivery_terminal_id FROM loads WHERE load_id IS NOT NULL AND delivery_terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'trip_driver', 'edge', count(*) FROM (SELECT DISTINCT trip_id, driver_id FROM trips WHERE trip_id IS NOT NULL AND driver_id IN (SELECT driver_id FROM drivers))
UNION ALL SELECT 'trip_truck', 'edge', count(*) FROM (SELECT DISTINCT trip_id, truck_id FROM trips WHERE trip_id IS NOT NULL AND truck_id IN (SELECT truck_id FROM trucks))
UNION ALL SELECT 'trip_trailer', 'edge', count(*) FROM (SELECT DISTINCT trip_id, trailer_id FROM trips WHERE trip_id IS NOT NULL AND trailer_id IN (SELECT trailer_id FROM trailers))
UNION ALL SELECT 'trip_load', 'edge', count(*) FROM (SELECT DISTINCT trip_id, load_id FROM trips WHERE trip_id IS NOT NULL AND load_id IN (SELECT load_id FROM loads))
UNION ALL SELECT 'trip_route', 'edge', count(*) FROM (SELECT DISTINCT trip_id, route_id FROM trips WHERE trip_id IS NOT NULL AND route_id IN (SELECT route_id FROM routes))
UNION ALL SELECT 'maintenance_event_truck', 'edge', count(*) FROM (SELECT DISTINCT maintenance_event_id, truck_id FROM maintenance_events WHERE maintenance_event_id IS NOT NULL AND truck_id IN (SELECT truck_id FROM trucks))
UNION ALL SELECT 'maintenance_event_terminal', 'edge', count(*) FROM (SELECT DISTINCT maintenance_event_id, terminal_id FROM maintenance_events WHERE maintenance_event_id IS NOT NULL AND terminal_id IN (SELECT terminal_id FROM terminals))
UNION ALL SELECT 'service_ticket_truck', 'edge', count(*) FROM (SELECT DISTINCT service_ticket_id, truck_id FROM service_tickets WHERE service_ticket_id IS NOT NULL AND truck_id IN (SELECT truck_id FROM trucks))
UNION ALL SELECT 'service_ticket_trip', 'edge', count(*) FROM (SELECT DISTINCT service_ticket_id, trip_id FROM service_tickets WHERE service_ticket_id IS NOT NULL AND trip_id IN (SELECT trip_id FROM trips))
