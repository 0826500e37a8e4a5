-- The customers of each month of first purchase who bought in each later month.
WITH sales AS (
    SELECT customer_key, amount, min(period) OVER (PARTITION BY customer_key) AS cohort,
           date_diff('month', cohort, period)::INTEGER AS months_since
    FROM dated_facts WHERE customer_key <> -1
), cohorts AS (
    SELECT cohort, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort, months_since, cohort_size, count(DISTINCT customer_key) AS active_customers,
       coalesce(sum(amount), 0) AS amount, active_customers / cohort_size AS retention
FROM (SELECT *, unnest(range(date_diff('month', cohort, DATE '2010-01-01')))::INTEGER AS months_since FROM cohorts)
LEFT JOIN sales USING (cohort, months_since)
GROUP BY cohort, months_since, cohort_size
