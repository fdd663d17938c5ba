-- The rows and total quantity of each layer.
SELECT 'clean_customer_master' AS view_name, count(*) AS row_count, NULL::BIGINT AS total_quantity
FROM clean_customer_master
UNION ALL
SELECT 'unify_billing_lines', count(*), sum(quantity)::BIGINT FROM unify_billing_lines
UNION ALL
SELECT 'complete_billing_lines', count(*), sum(quantity)::BIGINT FROM complete_billing_lines
UNION ALL
SELECT 'price_billing_lines', count(*), sum(quantity)::BIGINT FROM price_billing_lines
UNION ALL
SELECT 'age_billing_lines', count(*), sum(quantity)::BIGINT FROM age_billing_lines
UNION ALL
SELECT 'discount_billing_lines', count(*), sum(quantity)::BIGINT FROM discount_billing_lines
