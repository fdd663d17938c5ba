-- The sale lines with both a product and a quantity.
SELECT * FROM unify_billing_lines WHERE COLUMNS(['product_id', 'quantity']) IS NOT NULL
