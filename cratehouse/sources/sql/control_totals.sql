-- Daily control figures of both sales systems.
WITH live AS (
    SELECT sold_on::DATE AS day, sum(length(remark)) AS remark_chars, max(recorded_at) AS last_recorded_at
    FROM sales_current GROUP BY ALL
)
SELECT source_system, sale_date, count(*) AS row_count,
       3 * count(*) - count(customer_id) - count(employee_id) - count(product_id) AS null_ids,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, max(invoice_id) AS last_invoice,
       coalesce(max(remark_chars), 0)::BIGINT AS remark_chars, max(last_recorded_at) AS last_recorded_at
FROM sales_lines LEFT JOIN live ON source_system = 'current' AND sale_date IS NOT DISTINCT FROM day
GROUP BY ALL
