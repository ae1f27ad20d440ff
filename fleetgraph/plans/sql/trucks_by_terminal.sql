SELECT te.name AS terminal_name, count(DISTINCT tr.truck_id) AS truck_count
FROM trucks tr JOIN terminals te ON tr.home_terminal_id = te.terminal_id
GROUP BY te.name
ORDER BY truck_count DESC, terminal_name ASC
