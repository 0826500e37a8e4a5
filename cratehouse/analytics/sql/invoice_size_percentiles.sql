-- Exact percentiles of invoice value by year and customer type.
SELECT year, customer_type, len(sizes) AS invoices, sizes[(50 * invoices + 99) // 100] AS p50,
       sizes[(90 * invoices + 99) // 100] AS p90, sizes[(99 * invoices + 99) // 100] AS p99, sizes[-1] AS largest
FROM (SELECT year, customer_type, list(amount ORDER BY amount) AS sizes
      FROM (SELECT year, customer_type, source_system, invoice_id, coalesce(sum(amount), 0) AS amount
            FROM dated_facts GROUP BY ALL)
      GROUP BY ALL)
