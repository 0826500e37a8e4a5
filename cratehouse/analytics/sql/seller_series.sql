-- Every seller's months without gaps, with the change from the month before.
WITH months AS (
    SELECT employee_key, period, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0) AS amount
    FROM (SELECT employee_key, unnest((SELECT list(period) FROM sales_months)) AS period
          FROM (SELECT DISTINCT employee_key FROM dated_facts))
    LEFT JOIN dated_facts USING (employee_key, period)
    GROUP BY ALL
)
SELECT *, (amount - lag(amount) OVER w) / nullif(lag(amount) OVER w, 0) AS change
FROM months
WINDOW w AS (PARTITION BY employee_key ORDER BY period)
