-- The sale lines of both systems.
SELECT billing_id, billed_at, customer_id, employee_id, product_id, quantity::BIGINT AS quantity,
       rtrim(region, ' ') AS region, 'Sis nuevo' AS source_system
FROM billing
JOIN billing_detail USING (billing_id)
UNION ALL BY NAME
SELECT * EXCLUDE (source_rows), 'Sis antiguo' AS source_system FROM merged_legacy_lines
