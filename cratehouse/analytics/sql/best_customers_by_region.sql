-- The customers who rank third or better in their region and year.
SELECT *, rank() OVER (PARTITION BY region, year ORDER BY amount DESC)::INTEGER AS rank
FROM (SELECT region, year, customer_key, coalesce(sum(amount), 0) AS amount
      FROM dated_facts WHERE customer_key <> -1 AND region <> 'Unknown' GROUP BY ALL)
QUALIFY rank <= 3
