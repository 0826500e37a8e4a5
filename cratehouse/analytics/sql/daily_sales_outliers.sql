-- Days on which a region's units were over twice or under half the median of that weekday in the last eight weeks.
WITH days AS (
    SELECT region, sale_date, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM (SELECT region, unnest(range(DATE '2006-01-01', DATE '2010-01-01', INTERVAL 1 DAY))::DATE AS sale_date
          FROM (SELECT DISTINCT region FROM dated_facts))
    LEFT JOIN dated_facts USING (region, sale_date)
    GROUP BY ALL
)
SELECT *, median(quantity) OVER weeks AS usual, if(quantity > 2 * usual, 'high', 'low') AS direction
FROM days
WINDOW weeks AS (PARTITION BY region, dayofweek(sale_date) ORDER BY sale_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY sale_date >= '2006-02-26' AND usual > 0 AND (quantity > 2 * usual OR quantity < usual / 2)
