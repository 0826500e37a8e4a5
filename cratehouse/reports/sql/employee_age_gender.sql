-- Each gender's amount over five equal ranges of the seller's age.
WITH sales AS (
    SELECT gender, amount, employee_age, min(employee_age) OVER () AS lo, max(employee_age) OVER () AS hi
    FROM dated_facts WHERE employee_age IS NOT NULL AND gender IN ('F', 'M')
), ranges AS (
    SELECT gender, lo, hi, CASE WHEN hi = lo THEN 0 ELSE least(5 * (employee_age - lo) // (hi - lo), 4) END AS age_bin,
           coalesce(sum(amount), 0) AS amount
    FROM sales GROUP BY ALL
)
SELECT gender, age_bin, lo + age_bin * (hi - lo) / 5 AS age_from, age_from + (hi - lo) / 5 AS age_to, amount,
       rank() OVER (PARTITION BY gender ORDER BY amount DESC)::INTEGER AS rank
FROM ranges
