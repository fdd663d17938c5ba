-- The customer dimension with its places.
WITH members AS (
    SELECT *, 9 + row_number() OVER (
               ORDER BY customer_id, birth_date DESC, customer_type, zipcode, full_name)
                   AS customer_sk
    FROM clean_customer_master
), places AS (
    SELECT DISTINCT ON (zipcode) *
    FROM load_dim_geography
    ORDER BY zipcode, region, state, city, geography_sk
)
SELECT customer_sk, customer_id, full_name, customer_type, birth_date, p.*,
       customer_id IS NOT NULL
           AND customer_sk = min(customer_sk) OVER (PARTITION BY customer_id) AS is_primary
FROM members m
LEFT JOIN places p ON p.zipcode = m.zipcode
UNION ALL
SELECT -1, -1, 'Cliente Desconocido', 'Desconocido', NULL, NULL, NULL, NULL, NULL, NULL, false
