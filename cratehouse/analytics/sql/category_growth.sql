-- Each category's quarterly amount against one and four quarters earlier.
WITH quarters AS (
    SELECT category, date_trunc('quarter', period)::DATE AS period, coalesce(sum(amount), 0) AS amount
    FROM (SELECT category, unnest((SELECT list(period) FROM sales_months)) AS period
          FROM (SELECT DISTINCT category FROM dated_facts))
    LEFT JOIN dated_facts USING (category, period)
    GROUP BY 1, 2
)
SELECT *, (amount - lag(amount) OVER w) / nullif(lag(amount) OVER w, 0) AS change,
       (amount - lag(amount, 4) OVER w) / nullif(lag(amount, 4) OVER w, 0) AS yearly_change
FROM quarters
WINDOW w AS (PARTITION BY category ORDER BY period)
