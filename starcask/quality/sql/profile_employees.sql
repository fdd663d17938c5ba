-- The employee rows with a repeated id, stray spaces or an invalid date.
SELECT whole_id AS employee_id, full_name,
       count(whole_id) OVER (PARTITION BY whole_id) > 1 AS repeated_id,
       len([t FOR t IN [full_name, category, education_level]
            IF t != trim(t, ' ') OR contains(t, '  ')]) > 0 AS bad_spacing,
       hired_on IS NULL OR born_on IS NULL AS invalid_date
FROM dated_employees e
WHERE e.employee_id IS NOT NULL
QUALIFY repeated_id OR bad_spacing OR invalid_date
