-- Each sale with the price record in force on its date.
WITH in_force AS (
    SELECT product_id, sale_date, arg_max(unit_price, effective_date) FILTER (effective_date <= sale_date) AS price,
           max(effective_date) FILTER (effective_date <= sale_date) AS valid_from,
           min(effective_date) FILTER (effective_date > sale_date) AS valid_to
    FROM (SELECT DISTINCT product_id, sale_date FROM sales_lines) JOIN daily_prices USING (product_id)
    GROUP BY product_id, sale_date
    HAVING valid_from IS NOT NULL
)
SELECT source_system, invoice_id, line_no, sale_date, product_id, price AS unit_price, valid_from, valid_to
FROM sales_lines LEFT JOIN in_force USING (product_id, sale_date)
