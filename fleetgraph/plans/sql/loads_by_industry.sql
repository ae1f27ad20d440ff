SELECT s.industry, count(DISTINCT l.load_id) AS load_count
FROM loads l JOIN shippers s ON l.customer_id = s.customer_id
GROUP BY s.industry
ORDER BY load_count DESC, industry ASC NULLS FIRST
