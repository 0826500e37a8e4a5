-- Every line of both sales systems in one layout.
SELECT 'history' AS source_system, invoice_id, line_no, sale_date, customer_id, employee_id, product_id, quantity
FROM sales_history
UNION ALL
SELECT 'current', ticket, line, sold_on::DATE, buyer, seller, item, units
FROM sales_current
