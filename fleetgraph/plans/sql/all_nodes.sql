SELECT DISTINCT 'terminals' AS label, terminal_id AS node_id FROM terminals WHERE terminal_id IS NOT NULL
UNION SELECT DISTINCT 'trucks', truck_id FROM trucks WHERE truck_id IS NOT NULL
UNION SELECT DISTINCT 'trailers', trailer_id FROM trailers WHERE trailer_id IS NOT NULL
UNION SELECT DISTINCT 'drivers', driver_id FROM drivers WHERE driver_id IS NOT NULL
UNION SELECT DISTINCT 'shippers', customer_id FROM shippers WHERE customer_id IS NOT NULL
UNION SELECT DISTINCT 'routes', route_id FROM routes WHERE route_id IS NOT NULL
UNION SELECT DISTINCT 'loads', load_id FROM loads WHERE load_id IS NOT NULL
UNION SELECT DISTINCT 'trips', trip_id FROM trips WHERE trip_id IS NOT NULL
UNION SELECT DISTINCT 'maintenance_events', maintenance_event_id FROM maintenance_events WHERE maintenance_event_id IS NOT NULL
UNION SELECT DISTINCT 'service_tickets', service_ticket_id FROM service_tickets WHERE service_ticket_id IS NOT NULL
