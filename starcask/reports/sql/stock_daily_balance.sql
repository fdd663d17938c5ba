-- Each product's closing stock for every day.
WITH closings AS (
    SELECT product_id, read_at::DATE AS d, last(quantity ORDER BY read_at, quantity) AS quantity
    FROM timed_readings
    GROUP BY 1, 2
), calendar AS (
    SELECT product_id,
           unnest(generate_series(min(d), (SELECT max(d) FROM closings), INTERVAL 1 DAY))::DATE
               AS stock_date
    FROM closings
    GROUP BY 1
)
SELECT k.product_id, stock_date, quantity, (stock_date - d)::INTEGER AS days_since_reading,
       (stock_date - coalesce(max(stock_date) FILTER (quantity > 0) OVER so_far,
                              min(stock_date) OVER so_far - 1))::INTEGER AS days_out
FROM calendar k
ASOF JOIN closings c ON c.product_id = k.product_id AND stock_date >= d
WINDOW so_far AS (PARTITION BY k.product_id ORDER BY stock_date)
