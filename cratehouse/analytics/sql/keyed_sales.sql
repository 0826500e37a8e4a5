-- Each sale's source ids beside their keys.
SELECT source_system, invoice_id, line_no, sale_date,
       customer_id, if(customer_id IN (SELECT customer_key FROM dim_customer), customer_id, -1) AS customer_key,
       employee_id, if(employee_id IN (SELECT employee_key FROM dim_employee), employee_id, -1) AS employee_key,
       product_id, if(product_id IN (SELECT product_key FROM dim_product), product_id, -1) AS product_key
FROM sales_lines
