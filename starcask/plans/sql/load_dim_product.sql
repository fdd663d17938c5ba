-- The product dimension.
SELECT 9 + row_number() OVER (ORDER BY product_id, valid_from, price) AS product_sk, *
FROM prices
LEFT JOIN priced_products USING (product_id)
