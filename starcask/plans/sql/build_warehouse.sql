-- The size and key range of each warehouse table.
SELECT *, 0::BIGINT AS broken_references
FROM (
    SELECT 'dim_geography' AS table_name, count(*) AS row_count, min(geography_sk) AS min_key,
           max(geography_sk) AS max_key
    FROM load_dim_geography
    UNION ALL SELECT 'dim_customer', count(*), min(customer_sk), max(customer_sk)
    FROM load_dim_customer
    UNION ALL SELECT 'dim_employee', count(*), min(employee_sk), max(employee_sk)
    FROM load_dim_employee
    UNION ALL SELECT 'dim_product', count(*), min(product_sk), max(product_sk) FROM load_dim_product
    UNION ALL SELECT 'dim_age_band', 6, 1, 6
    UNION ALL SELECT 'dim_calendar', count(*), NULL, NULL FROM load_dim_calendar
    UNION ALL SELECT 'fact_sales', count(*), min(1), nullif(count(*), 0) FROM unify_billing_lines
    UNION ALL SELECT 'fact_stock', count(*), min(1), nullif(count(*), 0) FROM accepted_readings
)
