-- Amount, share and yearly change of cans and bottles.
WITH totals AS (
    SELECT year, container, coalesce(sum(amount), 0) AS amount
    FROM (SELECT range::INTEGER AS year, unnest(['can', 'bottle', 'Unknown']) AS container FROM range(2006, 2010))
    LEFT JOIN dated_facts USING (year, container)
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY year), 0) AS share,
       (amount - lag(amount) OVER years) / nullif(lag(amount) OVER years, 0) AS change
FROM totals
WINDOW years AS (PARTITION BY container ORDER BY year)
