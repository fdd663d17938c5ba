-- Each priced line with its liters and its invoice's total.
SELECT l.*,
       (quantity * if(price_from IS NULL, 0, coalesce(capacity_liters, 0)))::DECIMAL(15, 3)
           AS liters,
       (sum(gross_amount::DECIMAL(28, 6)) OVER (PARTITION BY billing_id))::DOUBLE AS invoice_total
FROM price_billing_lines l
LEFT JOIN priced_products p ON p.product_id = l.product_id
