-- The sellers whose lines have a negative tenure.
SELECT employee_id, first_hire_date, hire_date, min(billed_at) AS first_sold_at,
       count(*) AS early_lines, count(*) FILTER (billed_at < first_hire_date) AS unexplained_lines
FROM age_billing_lines
JOIN (SELECT *, min(hire_date) OVER (PARTITION BY employee_id) AS first_hire_date
      FROM typed_employees) USING (employee_id)
WHERE precedence = 1 AND employee_tenure < 0
GROUP BY ALL
