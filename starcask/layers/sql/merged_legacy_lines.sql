-- Legacy rows with a product, summed where they differ only in quantity.
SELECT billing_id, billed_at, customer_id, employee_id, product_id, rtrim(region, ' ') AS region,
       sum(quantity)::BIGINT AS quantity, count(*) AS source_rows
FROM billing_legacy
WHERE product_id IS NOT NULL
GROUP BY ALL
