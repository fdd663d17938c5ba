-- The one cleaned row of each customer id that facts use.
SELECT DISTINCT ON (customer_id) *
FROM clean_customer_master
WHERE customer_id IS NOT NULL
ORDER BY customer_id, birth_date DESC, customer_type, zipcode NULLS LAST, full_name NULLS LAST
