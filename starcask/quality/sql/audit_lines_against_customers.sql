-- Every line once per master row of its customer.
SELECT l.*, customer_type, c.customer_id IS NOT NULL AS matched
FROM unify_billing_lines l
LEFT JOIN clean_customer_master c ON c.customer_id = l.customer_id
