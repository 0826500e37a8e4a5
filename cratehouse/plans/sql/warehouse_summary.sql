-- Rows, rows with an unknown member, and totals of each warehouse table.
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       count(*) FILTER (-1 IN (customer_key, employee_key, product_key)) AS unknown_rows,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0) AS amount
FROM fact_sales
UNION ALL
SELECT 'fact_stock', count(*), count(*) FILTER (product_key = -1), coalesce(sum(quantity), 0)::BIGINT, NULL
FROM fact_stock
UNION ALL SELECT 'dim_customer', count(*), 1, NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*), 1, NULL, NULL FROM dim_employee
UNION ALL SELECT 'dim_product', count(*), 1, NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_category', count(*), 0, NULL, NULL FROM dim_category
UNION ALL SELECT 'dim_presentation', count(*), 0, NULL, NULL FROM dim_presentation
UNION ALL SELECT 'dim_date', count(*), 0, NULL, NULL FROM dim_date
