-- Additive Holt-Winters smoothing of each product's monthly units in each region.
WITH RECURSIVE months AS (
    SELECT product_key, region, period, coalesce(sum(quantity), 0)::BIGINT AS y
    FROM (SELECT *, unnest((SELECT list(period) FROM sales_months)) AS period
          FROM (SELECT DISTINCT product_key, region FROM dated_facts WHERE product_key <> -1))
    LEFT JOIN dated_facts USING (product_key, region, period)
    GROUP BY ALL
), states(product_key, region, period, quantity, fitted, level, trend, seasons) AS (
    SELECT product_key, region, max(period), 0::BIGINT, 0::DOUBLE, mean, 0::DOUBLE, list(y - mean ORDER BY period)
    FROM (SELECT *, avg(y) OVER (PARTITION BY product_key, region) AS mean FROM months WHERE year(period) = 2006)
    GROUP BY product_key, region, mean
    UNION ALL
    SELECT m.product_key, m.region, m.period, y, level + trend + seasons[1],
           0.3 * (y - seasons[1]) + 0.7 * (level + trend) AS new_level, 0.1 * (new_level - level) + 0.9 * trend,
           list_append(seasons[2:], 0.2 * (y - new_level) + 0.8 * seasons[1])
    FROM states s
    JOIN months m ON m.product_key = s.product_key AND m.region = s.region AND m.period = s.period + INTERVAL 1 MONTH
)
SELECT * EXCLUDE (seasons), seasons[12] AS season FROM states WHERE year(period) > 2006
