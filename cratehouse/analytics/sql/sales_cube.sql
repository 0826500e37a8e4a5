-- Totals and distinct customers for every subset of four attributes.
SELECT grouping(year, region, category, customer_type)::INTEGER AS rolled_up, year, region, category, customer_type,
       count(*) AS line_count, count(DISTINCT nullif(customer_key, -1)) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters), 0) AS liters,
       coalesce(sum(amount), 0) AS amount
FROM dated_facts
GROUP BY CUBE (year, region, category, customer_type)
HAVING count(*) > 0
