-- Both customer files without padding, each without its repeated rows.
SELECT DISTINCT customer_id, rtrim(full_name, ' ') AS full_name,
       rtrim(birth_date, ' ') AS birth_date, rtrim(city, ' ') AS city, rtrim(state, ' ') AS state,
       zipcode, customer_type,
       regexp_replace(left(birth_date, 100), '[^0-9/-]', '', 'g') AS birth_digits
FROM (SELECT *, 'Retail' AS customer_type FROM customers_retail
      UNION ALL
      SELECT *, 'Wholesale' FROM customers_wholesale)
