-- The zip codes that lost leading zeros, and whether the region file has them.
SELECT c.code AS zipcode, count(DISTINCT customer_id) AS customers,
       count(r.zipcode) > 0 AS recoverable, min(rtrim(region, ' ')) AS region
FROM (SELECT customer_id, printf('%05d', zipcode) AS code
      FROM united_customers
      WHERE zipcode BETWEEN 1 AND 9999) c
LEFT JOIN regions r ON rtrim(r.zipcode, ' ') = c.code
GROUP BY c.code
