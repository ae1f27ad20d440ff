WITH te AS (SELECT DISTINCT terminal_id, name FROM terminals)
SELECT te.terminal_id, te.name AS terminal_name,
       (SELECT count(DISTINCT tr.truck_id) FROM trucks tr WHERE tr.home_terminal_id = te.terminal_id) AS truck_count
FROM te
