-- Each customer's invoices and purchases in each year.
SELECT customer_key, customer_type, year, count(DISTINCT (source_system, invoice_id)) AS invoices,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters), 0) AS liters,
       coalesce(sum(amount), 0) AS amount
FROM dated_facts
GROUP BY ALL
