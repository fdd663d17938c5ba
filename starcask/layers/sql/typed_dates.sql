-- Every date text of the customers and employees, with the real date it spells or null.
WITH spelled AS (
    SELECT birth_digits AS spelling FROM united_customers
    UNION SELECT trim(birth_date, ' ') FROM employees
    UNION SELECT trim(employment_date, ' ') FROM employees
), fields AS (
    SELECT spelling, string_split_regex(spelling, '[/-]') AS f,
           CASE WHEN spelling SIMILAR TO '\d\d?(/\d\d?/|-\d\d?-)(\d\d){1,2}' THEN [f[3], f[1], f[2]]
                WHEN spelling SIMILAR TO '\d{4}(/\d\d?/|-\d\d?-)\d\d?' THEN f
                WHEN spelling SIMILAR TO '\d{8}' THEN [spelling[1:4], spelling[5:6], spelling[7:8]]
           END AS ymd,
           CASE WHEN length(ymd[1]) = 4 THEN nullif(ymd[1], '0000')
                WHEN ymd[1] >= '50' THEN '19' || ymd[1]
                ELSE '20' || ymd[1]
           END AS full_year
    FROM spelled
)
SELECT spelling, try_cast(full_year || '-' || ymd[2] || '-' || ymd[3] AS DATE) AS typed FROM fields
