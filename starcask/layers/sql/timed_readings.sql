-- The stock rows with a product, a quantity and a complete time.
SELECT product_id, read_at, quantity
FROM parsed_stock
WHERE product_id IS NOT NULL AND read_at IS NOT NULL AND quantity IS NOT NULL
