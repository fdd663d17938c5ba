-- Sales by the seller's gender, job and education.
SELECT gender, category, education_level, count(DISTINCT employee_id) AS employees,
       count(*) AS line_count, avg(employee_age) AS mean_age, avg(employee_tenure) AS mean_tenure,
       sum(net_amount) AS net_amount,
       sum(net_amount) / count(DISTINCT employee_id) AS net_per_employee
FROM full_sale_lines
JOIN typed_employees USING (employee_id)
WHERE precedence = 1
GROUP BY ALL
