-- For every day, each region's customers with a sale in the last 90 days.
WITH covered AS (
    SELECT region, customer_key, sale_date + unnest(range(90))::INTEGER AS full_date
    FROM (SELECT DISTINCT region, customer_key, sale_date FROM dated_facts WHERE customer_key <> -1)
)
SELECT region, full_date, count(DISTINCT customer_key) AS active_customers
FROM (SELECT region, unnest(range(DATE '2006-01-01', DATE '2010-01-01', INTERVAL 1 DAY))::DATE AS full_date
      FROM (SELECT DISTINCT region FROM covered))
LEFT JOIN covered USING (region, full_date)
GROUP BY ALL
