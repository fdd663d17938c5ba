-- Each product's last reading of each month.
SELECT product_id, date_trunc('month', read_at)::DATE AS month, max(read_at) AS read_at,
       last(quantity ORDER BY read_at, quantity) AS quantity, count(*) AS readings
FROM timed_readings
GROUP BY 1, 2
