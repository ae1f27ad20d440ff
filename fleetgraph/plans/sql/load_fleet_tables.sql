SELECT 'terminals' AS table_name, count(*) AS rows_written FROM terminals
UNION ALL SELECT 'trucks' AS table_name, count(*) AS rows_written FROM trucks
UNION ALL SELECT 'trailers' AS table_name, count(*) AS rows_written FROM trailers
UNION ALL SELECT 'drivers' AS table_name, count(*) AS rows_written FROM drivers
UNION ALL SELECT 'shippers' AS table_name, count(*) AS rows_written FROM shippers
UNION ALL SELECT 'routes' AS table_name, count(*) AS rows_written FROM routes
UNION ALL SELECT 'loads' AS table_name, count(*) AS rows_written FROM loads
UNION ALL SELECT 'trips' AS table_name, count(*) AS rows_written FROM trips
UNION ALL SELECT 'maintenance_events' AS table_name, count(*) AS rows_written FROM maintenance_events
UNION ALL SELECT 'service_tickets' AS table_name, count(*) AS rows_written FROM service_tickets
