-- Each sale's quantity, price and amount.
SELECT source_system, invoice_id, line_no, sale_date, product_key, quantity, unit_price, amount FROM fact_sales
