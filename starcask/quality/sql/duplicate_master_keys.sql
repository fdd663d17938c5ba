-- The ids that a master lists more than once.
SELECT master, natural_id, count(*) AS row_count
FROM (SELECT 'customer' AS master, customer_id AS natural_id FROM united_customers
      UNION ALL
      SELECT 'employee', whole_id FROM dated_employees
      UNION ALL
      SELECT 'product', try_cast(product_id AS BIGINT) FROM products
      WHERE product_id SIMILAR TO ' *\d{1,18} *'
      UNION ALL
      SELECT 'invoice', billing_id FROM billing)
WHERE natural_id IS NOT NULL OR master = 'customer'
GROUP BY ALL
HAVING count(*) > 1
