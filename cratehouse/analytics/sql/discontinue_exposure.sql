-- Each product's own sales, the other sales on its invoices, and the customers who depend on it.
WITH by_invoice AS (
    SELECT product_key, sum(own) AS amount, count(*) AS invoices, sum(whole - own) AS companion_amount
    FROM (SELECT source_system, invoice_id, product_key, coalesce(sum(amount), 0) AS own FROM fact_sales GROUP BY ALL)
    JOIN (SELECT source_system, invoice_id, coalesce(sum(amount), 0) AS whole FROM fact_sales GROUP BY ALL)
        USING (source_system, invoice_id)
    GROUP BY ALL
), by_customer AS (
    SELECT product_key, count(*) AS customers, count(*) FILTER (whole > 0 AND 5 * own >= whole) AS dependent_customers
    FROM (SELECT customer_key, product_key, sum(amount) AS own FROM fact_sales WHERE customer_key <> -1 GROUP BY ALL)
    JOIN (SELECT customer_key, sum(amount) AS whole FROM fact_sales GROUP BY ALL) USING (customer_key)
    GROUP BY product_key
)
SELECT product_key, coalesce(amount, 0) AS amount, coalesce(invoices, 0) AS invoices,
       coalesce(companion_amount, 0) AS companion_amount, coalesce(customers, 0) AS customers,
       coalesce(dependent_customers, 0) AS dependent_customers
FROM dim_product LEFT JOIN by_invoice USING (product_key) LEFT JOIN by_customer USING (product_key)
WHERE product_key <> -1
