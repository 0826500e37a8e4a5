-- The ten customers with the greatest amount.
SELECT *, row_number() OVER (ORDER BY amount DESC, customer_key)::INTEGER AS position
FROM (SELECT customer_key, coalesce(sum(amount), 0) AS amount FROM fact_sales WHERE customer_key <> -1 GROUP BY ALL)
QUALIFY position <= 10
