-- The customers in sales against those in the master.
SELECT count(s.customer_id) AS in_sales, count(m.customer_id) AS in_master,
       count(s.customer_id) FILTER (m.customer_id IS NULL) AS only_in_sales,
       count(m.customer_id) FILTER (s.customer_id IS NULL) AS only_in_master
FROM (SELECT DISTINCT customer_id FROM unify_billing_lines) s
FULL JOIN (SELECT DISTINCT customer_id FROM united_customers) m ON m.customer_id = s.customer_id
