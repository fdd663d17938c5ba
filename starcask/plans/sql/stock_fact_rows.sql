-- The stock fact, without its own key and that of the product row.
SELECT date_sk, quantity, p.product_id, valid_from AS product_valid_from, price
FROM accepted_readings r
ASOF LEFT JOIN price_validity_ranges p
    ON p.product_id = r.product_id AND date_sk::TIMESTAMP >= valid_from
