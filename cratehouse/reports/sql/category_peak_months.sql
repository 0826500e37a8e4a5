-- Each category's calendar months by their mean amount.
WITH totals AS (
    SELECT c.category, month, coalesce(sum(amount), 0) AS amount
    FROM (SELECT category, unnest(range(1, 13))::INTEGER AS month
          FROM (SELECT DISTINCT category FROM dated_facts WHERE category <> 'Unknown')) c
    LEFT JOIN dated_facts f ON f.category = c.category AND month(sale_date) = month
    GROUP BY ALL
)
SELECT category, month, amount / 4 AS mean_amount,
       rank() OVER (PARTITION BY category ORDER BY amount DESC)::INTEGER AS rank,
       amount = max(amount) OVER (PARTITION BY category) AS is_peak,
       amount = min(amount) OVER (PARTITION BY category) AS is_trough
FROM totals
