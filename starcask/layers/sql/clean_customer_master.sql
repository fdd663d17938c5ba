-- The united customers with cleaned birth dates, places and zip codes.
SELECT customer_id, full_name,
       coalesce(typed, DATE '1900-01-01') AS birth_date,
       coalesce(upper(replace(trim(city, ' '), 'ß', 'SS')), 'SIN CIUDAD') AS city,
       coalesce(upper(replace(trim(state, ' '), 'ß', 'SS')), 'SIN ESTADO') AS state,
       CASE WHEN zipcode NOT BETWEEN 10000 AND 99999 THEN '00000'
           ELSE zipcode::VARCHAR END AS zipcode,
       customer_type
FROM united_customers
LEFT JOIN typed_dates ON spelling = birth_digits
