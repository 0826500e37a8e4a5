-- The customer's and the seller's age on the day of each sale.
SELECT source_system, invoice_id, line_no, sale_date, customer_key, customer_age, employee_key, employee_age
FROM fact_sales
