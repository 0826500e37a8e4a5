-- Each category's stock arrivals in every month of 2002 to 2004.
WITH moves AS (
    SELECT category, date_trunc('month', movement_date)::DATE AS period, date_key, quantity, volume_cm3
    FROM fact_stock JOIN flat_products USING (product_key) WHERE movement_year BETWEEN 2002 AND 2004
)
SELECT category, period, count(date_key) AS movements, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(quantity::DECIMAL(22, 0) * volume_cm3 * 0.001), 0) AS liters
FROM (SELECT category, unnest(range(DATE '2002-01-01', DATE '2005-01-01', INTERVAL 1 MONTH))::DATE AS period
      FROM (SELECT DISTINCT category FROM moves))
LEFT JOIN moves USING (category, period)
GROUP BY ALL
