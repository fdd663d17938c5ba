-- Customers per state, city and name, in value order.
SELECT column_name, value, count(*) AS customers,
       row_number() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS position
FROM (SELECT unnest(['state', 'city', 'full_name']) AS column_name,
             unnest([state, city, full_name]) AS value
      FROM united_customers)
GROUP BY column_name, value
