-- The days between each customer's purchases, and who is overdue.
SELECT customer_key, count(*)::INTEGER AS purchase_days, max(sale_date) AS last_purchase, median(gap) AS median_gap,
       max(gap)::INTEGER AS longest_gap, DATE '2009-12-31' - last_purchase > 2 * median_gap AS is_overdue
FROM (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_key ORDER BY sale_date) AS gap
      FROM (SELECT DISTINCT customer_key, sale_date FROM dated_facts WHERE customer_key <> -1))
GROUP BY customer_key
