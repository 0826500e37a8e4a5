-- Each seller's sales from before the hire date.
SELECT employee_key, hire_date, min(sale_date) AS first_sale, count(*) AS line_count, coalesce(sum(amount), 0) AS amount
FROM fact_sales JOIN dim_employee USING (employee_key)
WHERE sale_date < hire_date
GROUP BY ALL
