-- The invoices that each two products share, and their lift.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS holders
    FROM (SELECT DISTINCT source_system, invoice_id, product_key
          FROM fact_sales WHERE quantity > 0 AND product_key <> -1)
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS invoices, a.holders AS invoices_a,
       b.holders AS invoices_b,
       count(*) * (SELECT count(DISTINCT (source_system, invoice_id)) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (source_system, invoice_id)
WHERE a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.holders, b.holders
