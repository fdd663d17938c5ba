-- Figures on the united customer files.
SELECT count(*) AS customers,
       count(*) - count(customer_id) AS null_ids,
       (SELECT count(customer_id)
        FROM (SELECT customer_id FROM united_customers GROUP BY 1 HAVING count(*) > 1))
           AS repeated_ids,
       count(*) FILTER (coalesce(city, '') = '') AS missing_cities,
       min(birth_date) AS min_birth_text,
       max(birth_date) AS max_birth_text,
       (SELECT count(*) FROM clean_customer_master WHERE birth_date = '1900-01-01')
           AS placeholder_births,
       count(*) FILTER (zipcode NOT BETWEEN 10000 AND 99999) AS bad_zipcodes,
       count(*) FILTER (NOT contains(full_name, ',')) AS names_without_comma,
       count(*) FILTER (regexp_matches(full_name, '\d')) AS names_with_digit,
       count(*) FILTER (contains(full_name, '  ')) AS names_double_spaced
FROM united_customers
