-- Every sale with the attributes that reports group by.
SELECT f.*, sale_year AS year, date_trunc('month', sale_date)::DATE AS period, customer_type, state, region, gender,
       product_name, is_diet, category, volume_cm3, container
FROM fact_sales f
JOIN dim_customer USING (customer_key)
JOIN dim_employee USING (employee_key)
JOIN flat_products USING (product_key)
