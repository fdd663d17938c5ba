-- The discounted lines together with their ages.
SELECT l.*, customer_age, employee_age, employee_tenure, age_band
FROM discount_billing_lines l
JOIN sale_ages a ON a.billed_at IS NOT DISTINCT FROM l.billed_at
                AND a.customer_id IS NOT DISTINCT FROM l.customer_id
                AND a.employee_id IS NOT DISTINCT FROM l.employee_id
