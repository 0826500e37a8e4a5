-- Each employee's latest record, and the unknown employee.
SELECT employee_id AS employee_key, coalesce(nullif(trim(employee_name, ' '), ''), 'Unknown') AS employee_name,
       coalesce(gender, 'Unknown') AS gender, birth_date, hire_date
FROM employee_records
WHERE employee_id >= 0
QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_id)
UNION ALL
SELECT -1, 'Unknown', 'Unknown', NULL, NULL
