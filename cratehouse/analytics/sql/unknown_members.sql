-- The sales with a null or an unlisted id, by system and dimension.
WITH ids AS (
    SELECT source_system, 'customer' AS dimension, customer_id AS id, customer_key >= 0 AS listed, line_no, quantity
    FROM sales_lines LEFT JOIN dim_customer ON customer_id = customer_key
    UNION ALL
    SELECT source_system, 'employee', employee_id, employee_key >= 0, line_no, quantity
    FROM sales_lines LEFT JOIN dim_employee ON employee_id = employee_key
    UNION ALL
    SELECT source_system, 'product', product_id, product_key >= 0, line_no, quantity
    FROM sales_lines LEFT JOIN dim_product ON product_id = product_key
)
SELECT source_system, dimension, count(line_no) AS line_count, count(line_no) - count(id) AS null_lines,
       count(id) FILTER (listed IS NOT true) AS orphan_lines,
       count(DISTINCT id) FILTER (listed IS NOT true) AS orphan_ids,
       coalesce(sum(quantity) FILTER (listed IS NOT true), 0)::BIGINT AS unknown_quantity
FROM (SELECT source_system, unnest(['customer', 'employee', 'product']) AS dimension
      FROM (VALUES ('history'), ('current')) AS systems(source_system))
LEFT JOIN ids USING (source_system, dimension)
GROUP BY source_system, dimension
