-- The five sellers whose amount grew most from 2008 to 2009.
WITH sellers AS (
    SELECT employee_key, coalesce(sum(amount) FILTER (sale_year = 2009), 0) AS latest,
           coalesce(sum(amount) FILTER (sale_year = 2008), 0) AS prior_amount,
           (100 * (latest - prior_amount))::DOUBLE / (100 * prior_amount) AS growth
    FROM fact_sales WHERE employee_key <> -1 GROUP BY employee_key HAVING prior_amount > 0
)
SELECT row_number() OVER (ORDER BY growth DESC, employee_key)::INTEGER AS position, employee_key, latest AS amount,
       prior_amount, growth
FROM sellers
QUALIFY position <= 5
