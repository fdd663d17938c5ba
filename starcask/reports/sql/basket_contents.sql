-- The distinct products of each system's numbered invoices.
SELECT DISTINCT source_system || billing_id AS basket, product_id
FROM unify_billing_lines
WHERE billing_id IS NOT NULL AND product_id IS NOT NULL
