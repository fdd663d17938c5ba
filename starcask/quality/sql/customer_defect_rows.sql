-- The customers with a missing city or a malformed name.
SELECT customer_id, customer_type, full_name, city,
       coalesce(city, '') = '' AS missing_city,
       contains(full_name, ',') IS FALSE AS no_comma,
       regexp_matches(full_name, '\d') IS TRUE AS has_digit,
       contains(full_name, '  ') IS TRUE AS double_space
FROM united_customers
WHERE missing_city OR no_comma OR has_digit OR double_space
