SELECT 'terminals' AS view_name, count(*) AS row_count FROM terminals
UNION ALL SELECT 'trucks' AS view_name, count(*) AS row_count FROM trucks
UNION ALL SELECT 'trailers' AS view_name, count(*) AS row_count FROM trailers
UNION ALL SELECT 'drivers' AS view_name, count(*) AS row_count FROM drivers
UNION ALL SELECT 'shippers' AS view_name, count(*) AS row_count FROM shippers
UNION ALL SELECT 'routes' AS view_name, count(*) AS row_count FROM routes
UNION ALL SELECT 'loads' AS view_name, count(*) AS row_count FROM loads
UNION ALL SELECT 'trips' AS view_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'maintenance_events' AS view_name, count(*) AS row_count FROM maintenance_events
UNION ALL SELECT 'service_tickets' AS view_name, count(*) AS row_count FROM service_tickets
