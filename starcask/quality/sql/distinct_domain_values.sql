-- The distinct regions, states, cities and genders, with their number of paddings.
SELECT column_name, rtrim(raw, ' ') AS value, count(DISTINCT raw) AS spellings
FROM (SELECT unnest(['region', 'state', 'city']) AS column_name,
             unnest([region, state, city]) AS raw
      FROM regions
      UNION ALL
      SELECT 'gender', gender FROM employees WHERE employee_id IS NOT NULL)
GROUP BY ALL
