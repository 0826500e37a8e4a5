-- The lines of both systems with their year.
SELECT *, year(sale_date)::INTEGER AS sale_year FROM sales_lines
