-- Each month's amount against its year's monthly mean.
SELECT *, amount / nullif(avg(amount) OVER (PARTITION BY year), 0) AS seasonal_index
FROM (SELECT year(period)::INTEGER AS year, month(period)::INTEGER AS month, coalesce(sum(amount), 0) AS amount
      FROM sales_months LEFT JOIN dated_facts USING (period) GROUP BY period)
