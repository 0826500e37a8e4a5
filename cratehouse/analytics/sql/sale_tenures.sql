-- The seller's years of service on the day of each sale.
SELECT source_system, invoice_id, line_no, sale_date, employee_key, employee_tenure FROM fact_sales
