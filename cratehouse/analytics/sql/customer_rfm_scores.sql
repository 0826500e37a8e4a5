-- Each customer's fifth by recency, frequency and amount.
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT customer_key, (DATE '2009-12-31' - max(sale_date))::INTEGER AS recency_days,
             count(DISTINCT (source_system, invoice_id)) AS invoices, coalesce(sum(amount), 0) AS amount
      FROM dated_facts WHERE customer_key <> -1 GROUP BY ALL)
