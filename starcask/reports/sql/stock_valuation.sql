-- Month-end stock by category, in units, liters and money.
SELECT month, category, count(*) AS products, count(*) - count(price) AS unpriced_products,
       sum(quantity)::BIGINT AS quantity,
       sum(quantity * coalesce(capacity_liters, 0))::DECIMAL(25, 3) AS liters,
       sum((quantity * price)::DECIMAL(28, 6))::DOUBLE AS stock_value
FROM stock_month_end_snapshot s
ASOF LEFT JOIN price_validity_ranges v ON v.product_id = s.product_id AND read_at >= valid_from
LEFT JOIN priced_products p ON p.product_id = s.product_id
GROUP BY month, category
