WITH te AS (SELECT DISTINCT terminal_id, name, capacity_trucks FROM terminals)
SELECT te.terminal_id, te.name, te.capacity_trucks,
       (SELECT count(DISTINCT tr.truck_id) FROM trucks tr WHERE tr.home_terminal_id = te.terminal_id) AS trucks_homed,
       CASE WHEN te.capacity_trucks > 0 THEN
         100.0 * (SELECT count(DISTINCT tr.truck_id) FROM trucks tr WHERE tr.home_terminal_id = te.terminal_id)
         / te.capacity_trucks END AS utilization_pct
FROM te
