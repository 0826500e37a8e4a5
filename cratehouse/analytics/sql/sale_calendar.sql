-- The calendar attributes of each sale.
SELECT source_system, invoice_id, line_no, sale_date, date_key, sale_year AS year,
       quarter(sale_date)::INTEGER AS quarter, month(sale_date)::INTEGER AS month, day(sale_date)::INTEGER AS day
FROM fact_sales
