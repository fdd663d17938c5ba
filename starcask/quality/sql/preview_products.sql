-- The first five product rows in the order of their text.
SELECT (row_number() OVER (ORDER BY product_id, product_name, package))::INTEGER AS position, *
FROM products
QUALIFY position <= 5
