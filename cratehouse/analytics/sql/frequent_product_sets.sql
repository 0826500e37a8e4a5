-- Sets of two to four products held by at least five invoices and one in a thousand.
WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY source_system, invoice_id) AS invoice, product_key
    FROM fact_sales WHERE quantity > 0 AND product_key <> -1
), needed AS (
    SELECT greatest(max(invoice) / 1000, 5) FROM held
), pairs AS (
    SELECT invoice, [a.product_key, b.product_key] AS items
    FROM held a JOIN held b USING (invoice) WHERE b.product_key > a.product_key
    QUALIFY count(*) OVER (PARTITION BY a.product_key, b.product_key) >= (FROM needed)
), triples AS (
    SELECT invoice, list_append(pairs.items, product_key) AS items
    FROM pairs JOIN held USING (invoice) WHERE product_key > pairs.items[2]
    QUALIFY count(*) OVER (PARTITION BY pairs.items, product_key) >= (FROM needed)
), quadruples AS (
    SELECT invoice, list_append(triples.items, product_key) AS items
    FROM triples JOIN held USING (invoice) WHERE product_key > triples.items[3]
    QUALIFY count(*) OVER (PARTITION BY triples.items, product_key) >= (FROM needed)
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, count(*) AS invoices,
       count(*) / (SELECT max(invoice) FROM held) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items
