-- Each sale with the price record in force on its date, or else its product's oldest.
WITH records AS (
    SELECT product_id AS priced, unit_price, effective_date AS valid_from, lead(effective_date) OVER days AS valid_to,
           row_number() OVER days = 1 AS is_oldest
    FROM daily_prices WINDOW days AS (PARTITION BY product_id ORDER BY effective_date)
), chosen AS (
    SELECT * FROM (SELECT DISTINCT product_id, sale_date FROM sales_lines) JOIN records ON product_id = priced
    WHERE (sale_date >= valid_from OR is_oldest) AND (sale_date < valid_to OR valid_to IS NULL)
)
SELECT source_system, invoice_id, line_no, sale_date, product_id, unit_price, valid_from, valid_to
FROM sales_lines LEFT JOIN chosen USING (product_id, sale_date)
