-- The ages that go with each combination of customer, seller and time of sale.
SELECT s.*,
       floor((billed_at::DATE - c.birth_date) / 365.25)::BIGINT AS customer_age,
       floor((billed_at::DATE - e.birth_date) / 365.25)::BIGINT AS employee_age,
       floor((billed_at::DATE - e.hire_date) / 365.25)::BIGINT AS employee_tenure,
       CASE WHEN customer_age BETWEEN 0 AND 12 THEN 1 WHEN customer_age BETWEEN 13 AND 19 THEN 2
            WHEN customer_age BETWEEN 20 AND 39 THEN 3 WHEN customer_age BETWEEN 40 AND 65 THEN 4
            WHEN customer_age = 66 THEN 5 WHEN customer_age BETWEEN 67 AND 120 THEN 6
       END AS age_band
FROM (SELECT DISTINCT customer_id, employee_id, billed_at FROM unify_billing_lines) s
LEFT JOIN primary_customer_rows c ON c.customer_id = s.customer_id
LEFT JOIN typed_employees e ON e.employee_id = s.employee_id AND e.precedence = 1
