-- The lines without a price, by product and cause.
SELECT product_id,
       CASE WHEN product_id IS NULL THEN 'no product'
            WHEN price_from IS NOT NULL THEN 'empty price'
            WHEN product_id IN (SELECT product_id FROM price_validity_ranges)
                THEN 'sold before first price'
            ELSE 'never priced'
       END AS cause,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       min(billed_at) AS first_sold_at, max(billed_at) AS last_sold_at
FROM price_billing_lines
WHERE unit_price IS NULL
GROUP BY 1, 2
