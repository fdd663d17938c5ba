-- The highest price of each product and instant, ended by the next.
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       max(price) AS price, valid_to IS NULL AS is_current
FROM prices
WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
GROUP BY product_id, valid_from
