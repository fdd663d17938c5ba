-- The rows, nulls and total of every column of the views that feed the warehouse.
WITH cells AS (
    SELECT 'geography_master' AS view_name, *
    FROM (SELECT length(COLUMNS(* EXCLUDE (geography_sk))) FROM load_dim_geography)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
    UNION ALL SELECT 'employee_master', *
    FROM (SELECT employee_id, length(COLUMNS('full_name|gender|category|education_level')),
                 COLUMNS('_date') - DATE '1970-01-01'
          FROM typed_employees)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
    UNION ALL SELECT 'product_versions', *
    FROM (SELECT COLUMNS('product_id|price|is_diet|capacity_liters')::DOUBLE,
                 length(COLUMNS('description|package|category')),
                 valid_from::DATE - DATE '1970-01-01' AS valid_from
          FROM load_dim_product)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
    UNION ALL SELECT 'age_bands', *
    FROM (SELECT * REPLACE (length(label) AS label)
          FROM (VALUES (1, 0, 12, 'Niño'), (2, 13, 19, 'Adolescente'), (3, 20, 39, 'Adulto joven'),
                       (4, 40, 65, 'Adulto'), (5, 66, 66, 'consumidores de 66'),
                       (6, 67, 120, 'Adultos mayores')) bands(age_band, age_from, age_to, label))
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
    UNION ALL SELECT 'stock_readings', *
    FROM (SELECT product_id, date_sk - DATE '1970-01-01' AS read_on, quantity
          FROM accepted_readings)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
    UNION ALL SELECT 'final_sales', *
    FROM (SELECT COLUMNS(* EXCLUDE (billed_at, price_from, region, source_system))::DOUBLE,
                 length(COLUMNS('region|source_system')),
                 COLUMNS('billed_at|price_from')::DATE - DATE '1970-01-01'
          FROM full_sale_lines)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (*))
), listed AS (
    SELECT view_name, unnest(regexp_extract_all(names, '\w+')) AS column_name
    FROM (VALUES
        ('geography_master', 'zipcode city state region'),
        ('employee_master', 'employee_id full_name gender category education_level birth_date
                             hire_date'),
        ('product_versions', 'product_id valid_from price description package category is_diet
                              capacity_liters'),
        ('age_bands', 'age_band age_from age_to label'),
        ('stock_readings', 'product_id read_on quantity'),
        ('final_sales', 'billing_id billed_at customer_id employee_id product_id quantity region
                         source_system price_from unit_price gross_amount liters invoice_total
                         discount_id discount_rate net_amount customer_age employee_age
                         employee_tenure age_band')) views(view_name, names)
)
SELECT l.view_name, l.column_name, count(c.view_name) AS row_count,
       row_count - count(number) AS null_count, sum(number) AS total
FROM listed l LEFT JOIN cells c ON (c.view_name, c.column_name) = (l.view_name, l.column_name)
GROUP BY l.view_name, l.column_name
