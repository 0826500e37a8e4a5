-- The customer's age group on the day of each sale.
SELECT source_system, invoice_id, line_no, sale_date, customer_age, age_group FROM fact_sales
