-- Amount, share and yearly change of diet and other drinks.
WITH totals AS (
    SELECT y::INTEGER AS year, diet_class, coalesce(sum(amount), 0) AS amount
    FROM (SELECT *, unnest(range(2006, 2010)) AS y
          FROM (VALUES ('diet', true), ('non-diet', false), ('Unknown', NULL)) AS classes(diet_class, flag))
    LEFT JOIN dated_facts ON sale_year = y AND is_diet IS NOT DISTINCT FROM flag
    GROUP BY y, diet_class
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY year), 0) AS share,
       (amount - lag(amount) OVER years) / nullif(lag(amount) OVER years, 0) AS change
FROM totals
WINDOW years AS (PARTITION BY diet_class ORDER BY year)
