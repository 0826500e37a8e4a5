-- Each buyer's runs of sales with no gap of over 14 days.
WITH marked AS (
    SELECT *, sold_on > lag(sold_on) OVER (PARTITION BY buyer ORDER BY sold_on) + INTERVAL 336 HOURS AS after_gap
    FROM sales_current WHERE buyer IS NOT NULL AND sold_on IS NOT NULL
)
SELECT buyer, min(sold_on) AS first_sold_on, max(sold_on) AS last_sold_on, count(*) AS line_count,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY buyer ORDER BY sold_on) AS spell FROM marked)
GROUP BY buyer, spell
