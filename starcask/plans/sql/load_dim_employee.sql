-- The employee dimension.
SELECT 9 + row_number() OVER (ORDER BY employee_id, precedence) AS employee_sk,
       * EXCLUDE (precedence), precedence = 1 AS is_primary
FROM typed_employees
UNION ALL
SELECT -1, -1, 'Empleado Desconocido', NULL, NULL, NULL, NULL, NULL, false
