SELECT count(DISTINCT load_id) AS loads_delivered
FROM loads WHERE lower(trim(status)) = 'delivered'
