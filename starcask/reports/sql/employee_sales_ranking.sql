-- Sellers ranked by net revenue in each year.
SELECT year(billed_at)::INTEGER AS sale_year, employee_id, full_name, category,
       count(DISTINCT billing_id) AS invoices, count(DISTINCT customer_id) AS customers,
       coalesce(sum(net), 0)::DOUBLE AS net_amount,
       rank() OVER (PARTITION BY sale_year ORDER BY coalesce(sum(net), 0) DESC) AS revenue_rank
FROM (SELECT *, net_amount::DECIMAL(28, 6) AS net FROM discount_billing_lines)
JOIN typed_employees USING (employee_id)
WHERE precedence = 1 AND billed_at IS NOT NULL
GROUP BY sale_year, employee_id, full_name, category
