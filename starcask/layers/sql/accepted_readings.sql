-- The stock rows that can be loaded.
SELECT product_id, date_sk, quantity
FROM parsed_stock
WHERE NOT (bad_product_id OR bad_read_at OR bad_quantity)
