-- Each line with its product's last reading.
SELECT l.*, read_at AS stock_read_at, held AS stock_quantity, quantity > held AS exceeds_stock
FROM unify_billing_lines l
ASOF LEFT JOIN (SELECT product_id, read_at, max(quantity) AS held FROM timed_readings
                GROUP BY ALL) r
    ON r.product_id = l.product_id AND billed_at >= read_at
