SELECT
  (SELECT count(DISTINCT terminal_id) FROM terminals)
  + (SELECT count(DISTINCT truck_id) FROM trucks)
  + (SELECT count(DISTINCT trailer_id) FROM trailers)
  + (SELECT count(DISTINCT driver_id) FROM drivers)
  + (SELECT count(DISTINCT customer_id) FROM shippers)
  + (SELECT count(DISTINCT route_id) FROM routes)
  + (SELECT count(DISTINCT load_id) FROM loads)
  + (SELECT count(DISTINCT trip_id) FROM trips)
  + (SELECT count(DISTINCT maintenance_event_id) FROM maintenance_events)
  + (SELECT count(DISTINCT service_ticket_id) FROM service_tickets) AS total_nodes
