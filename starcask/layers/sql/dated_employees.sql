-- Every row of the employee sheet, with its whole id and what its two dates spell.
SELECT e.*, try_cast(trunc(employee_id) AS BIGINT) AS whole_id, hired.typed AS hired_on,
       born.typed AS born_on,
       coalesce(hired.spelling != '' AND hired.typed IS NULL, false) AS bad_hire,
       coalesce(born.spelling != '' AND born.typed IS NULL, false) AS bad_birth
FROM employees e
LEFT JOIN typed_dates hired ON hired.spelling = trim(employment_date, ' ')
LEFT JOIN typed_dates born ON born.spelling = trim(birth_date, ' ')
