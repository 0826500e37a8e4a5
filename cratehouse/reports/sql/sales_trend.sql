-- Units, liters and amount of every month.
SELECT period, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters), 0) AS liters,
       coalesce(sum(amount), 0) AS amount
FROM sales_months LEFT JOIN dated_facts USING (period)
GROUP BY ALL
