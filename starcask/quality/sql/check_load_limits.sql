-- Per table and column, the values that are too long and those that cannot be typed.
WITH counts AS (
    SELECT 'billing' AS table_name, 'length' AS rule,
           count(nullif(length(region) > 90, false)) AS region
    FROM billing
    UNION ALL BY NAME
    SELECT 'billing_legacy' AS table_name, 'length' AS rule,
           count(nullif(length(region) > 45, false)) AS region
    FROM billing_legacy
    UNION ALL BY NAME
    SELECT 'customers_retail' AS table_name, 'length' AS rule,
           count(nullif(length(COLUMNS(* EXCLUDE (customer_id, zipcode))) > 255, false))
    FROM customers_retail
    UNION ALL BY NAME
    SELECT 'customers_wholesale' AS table_name, 'length' AS rule,
           count(nullif(length(COLUMNS(* EXCLUDE (customer_id, zipcode))) > 255, false))
    FROM customers_wholesale
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, 'length' AS rule,
           count(nullif(length(COLUMNS(* EXCLUDE (employee_id))) > 255, false))
    FROM employees
    UNION ALL BY NAME
    SELECT 'holidays' AS table_name, 'length' AS rule,
           count(nullif(length(holiday) > 255, false)) AS holiday
    FROM holidays
    UNION ALL BY NAME
    SELECT 'products' AS table_name, 'length' AS rule, count(nullif(length(COLUMNS(*)) > 50, false))
    FROM products
    UNION ALL BY NAME
    SELECT 'regions' AS table_name, 'length' AS rule, count(nullif(length(COLUMNS(*)) > 50, false))
    FROM regions
    UNION ALL BY NAME
    SELECT 'stock' AS table_name, 'length' AS rule, count(nullif(length(COLUMNS(*)) > 50, false))
    FROM stock
    UNION ALL BY NAME
    SELECT 'products' AS table_name, 'type' AS rule,
           count(*) FILTER (product_id NOT SIMILAR TO ' *\d{0,18} *') AS product_id
    FROM products
    UNION ALL BY NAME
    SELECT 'stock' AS table_name, 'type' AS rule, count(*) FILTER (bad_product_id) AS product_id,
           count(*) FILTER (bad_read_at) AS read_at, count(*) FILTER (bad_quantity) AS quantity
    FROM parsed_stock
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, 'type' AS rule, count(*) FILTER (bad_hire) AS employment_date,
           count(*) FILTER (bad_birth) AS birth_date
    FROM dated_employees
)
SELECT table_name, column_name, rule, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rule))
    INTO NAME column_name VALUE violations)
