-- Missing, unreadable and readable values of each typed field that is staged as text.
WITH cells(table_name, column_name, text, value) AS (
    SELECT 'raw_customers', unnest(['customer_type', 'birth_date']), unnest([customer_type, birth_date]), NULL
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', unnest(['customer_type', 'birth_date']), '', unnest([customer_type, birth_date::TEXT])
    FROM customer_records
    UNION ALL
    SELECT 'raw_employees', unnest(['gender', 'birth_date', 'hire_date']), unnest([gender, birth_date, hire_date]), NULL
    FROM raw_employees
    UNION ALL
    SELECT 'raw_employees', unnest(['gender', 'birth_date', 'hire_date']), '',
           unnest([gender, birth_date::TEXT, hire_date::TEXT])
    FROM employee_records
    UNION ALL
    SELECT 'raw_products', unnest(['category', 'is_diet', 'volume_cm3', 'container']),
           unnest([category, is_diet, volume_cm3, container]), NULL
    FROM raw_products
    UNION ALL
    SELECT 'raw_products', unnest(['category', 'is_diet', 'volume_cm3', 'container']), '',
           unnest([category, is_diet::TEXT, volume_cm3::TEXT, container])
    FROM product_records
    UNION ALL
    SELECT 'raw_stock', unnest(['movement_date', 'quantity']), unnest([movement_date, quantity]), NULL
    FROM raw_stock
    UNION ALL
    SELECT 'raw_stock', unnest(['movement_date', 'quantity']), '', unnest([movement_date::TEXT, quantity::TEXT])
    FROM stock_records
), fields AS (
    SELECT table_name, unnest(columns) AS column_name
    FROM (VALUES ('raw_customers', ['customer_type', 'birth_date']),
                 ('raw_employees', ['gender', 'birth_date', 'hire_date']),
                 ('raw_products', ['category', 'is_diet', 'volume_cm3', 'container']),
                 ('raw_stock', ['movement_date', 'quantity'])) AS tables(table_name, columns)
)
-- Each cell is listed twice above: once as it was written and once as it was read.
SELECT table_name, column_name, count(cells.table_name) // 2 - count(*) FILTER (trim(text, ' ') <> '') AS missing,
       count(*) FILTER (trim(text, ' ') <> '') - count(value) AS unreadable, count(value) AS readable,
       count(DISTINCT value) AS distinct_values
FROM fields LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
