-- The sales of each month of sale, by the month in which they were recorded.
WITH arrivals AS (
    SELECT NULL::DATE AS batch_month, sale_date, product_id AS product_key, quantity FROM sales_history
    UNION ALL
    SELECT date_trunc('month', recorded_at)::DATE, sold_on::DATE, item, units FROM sales_current
)
SELECT batch_month, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(quantity * unit_price::DECIMAL(22, 2)), 0) AS amount
FROM arrivals
LEFT JOIN (SELECT DISTINCT product_key, sale_date, unit_price FROM fact_sales) USING (product_key, sale_date)
GROUP BY ALL
