-- The stock fact with every version of each reading's product, without its own key.
SELECT product_sk, date_sk, quantity, p.product_id, valid_from AS product_valid_from, price
FROM accepted_readings r
LEFT JOIN load_dim_product p ON p.product_id = r.product_id
