-- The amount by the customer's age group on the day of the sale.
SELECT *, amount / nullif(sum(amount) OVER (), 0) AS share
FROM (SELECT age_group, coalesce(sum(amount), 0) AS amount FROM fact_sales GROUP BY ALL)
