-- Years of service ranked by amount.
SELECT *, rank() OVER (ORDER BY amount DESC)::INTEGER AS rank
FROM (SELECT employee_tenure, count(DISTINCT employee_key) AS sellers, coalesce(sum(amount), 0) AS amount
      FROM fact_sales WHERE employee_tenure IS NOT NULL GROUP BY ALL)
