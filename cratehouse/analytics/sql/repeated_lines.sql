-- Invoice lines that occur more than once, with their number of different versions.
SELECT source_system, invoice_id, line_no, count(*) AS copies,
       count(DISTINCT (sale_date, customer_id, employee_id, product_id, quantity)) AS versions
FROM sales_lines
GROUP BY ALL
HAVING copies > 1
