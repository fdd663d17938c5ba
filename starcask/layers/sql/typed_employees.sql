-- The employees that can be loaded. Precedence 1 marks the row of an id that facts use.
SELECT *, row_number() OVER (
           PARTITION BY employee_id
           ORDER BY hire_date DESC NULLS LAST, birth_date DESC NULLS LAST,
                    gender, category, education_level, full_name) AS precedence
FROM (SELECT whole_id AS employee_id, rtrim(full_name, ' ') AS full_name,
             rtrim(gender, ' ') AS gender, rtrim(category, ' ') AS category,
             rtrim(education_level, ' ') AS education_level,
             born_on AS birth_date, hired_on AS hire_date
      FROM dated_employees
      WHERE whole_id IS NOT NULL AND NOT bad_hire AND NOT bad_birth)
