-- Sellers grouped by any chain of shared retail accounts.
WITH RECURSIVE accounts AS (
    SELECT employee_key, customer_key FROM dated_facts WHERE employee_key <> -1 AND customer_type = 'R'
    GROUP BY ALL HAVING count(DISTINCT sale_date) > 1
), colleagues AS (
    SELECT DISTINCT a.employee_key, b.employee_key AS other FROM accounts a JOIN accounts b USING (customer_key)
), reach(origin, employee_key) AS (
    SELECT employee_key, employee_key FROM dim_employee WHERE employee_key <> -1
    UNION
    SELECT origin, other FROM reach JOIN colleagues USING (employee_key) WHERE origin < other
), members AS (
    SELECT employee_key, min(origin) AS group_key FROM reach GROUP BY ALL
)
SELECT *
FROM members
JOIN (SELECT group_key, count(DISTINCT employee_key) AS sellers, count(DISTINCT customer_key) AS customers
      FROM members LEFT JOIN accounts USING (employee_key) GROUP BY ALL) USING (group_key)
