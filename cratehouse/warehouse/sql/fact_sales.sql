-- Every sale with its keys, and the price, ages and tenure of its date.
WITH oldest AS (
    SELECT product_id AS product_key, arg_min(unit_price, effective_date) AS oldest_price FROM daily_prices GROUP BY ALL
), keyed AS (
    SELECT s.*, c.customer_key, e.employee_key, nullif(p.product_key, -1) AS product_key, volume_cm3, hire_date,
           c.birth_date AS customer_birth, e.birth_date AS employee_birth, strftime(sale_date, '%m%d') AS sale_day
    FROM sales_lines s
    LEFT JOIN dim_customer c ON customer_id = c.customer_key
    LEFT JOIN dim_employee e ON employee_id = e.employee_key
    LEFT JOIN flat_products p ON product_id = p.product_key
), prices AS (
    SELECT d.product_key, d.sale_date, coalesce(arg_max(unit_price, effective_date), max(oldest_price)) AS unit_price
    FROM (SELECT DISTINCT product_key, sale_date FROM keyed) d
    JOIN oldest USING (product_key)
    LEFT JOIN daily_prices ON d.product_key = product_id AND effective_date <= d.sale_date
    GROUP BY ALL
)
SELECT source_system, invoice_id, line_no, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key, sale_date,
       year(sale_date)::INTEGER AS sale_year, coalesce(customer_key, -1) AS customer_key,
       coalesce(employee_key, -1) AS employee_key, coalesce(product_key, -1) AS product_key, quantity, unit_price,
       (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS amount,
       (quantity::DECIMAL(22, 0) * volume_cm3 * 0.001)::DECIMAL(22, 3) AS liters,
       CASE WHEN sale_date >= customer_birth THEN sale_year - year(customer_birth)::INTEGER
            - (sale_day < strftime(customer_birth, '%m%d'))::INTEGER END AS customer_age,
       CASE WHEN sale_date >= employee_birth THEN sale_year - year(employee_birth)::INTEGER
            - (sale_day < strftime(employee_birth, '%m%d'))::INTEGER END AS employee_age,
       CASE WHEN sale_date >= hire_date THEN sale_year - year(hire_date)::INTEGER
            - (sale_day < strftime(hire_date, '%m%d'))::INTEGER END AS employee_tenure,
       CASE WHEN customer_age < 20 THEN '0-19' WHEN customer_age < 40 THEN '20-39' WHEN customer_age <= 50 THEN '40-50'
            WHEN customer_age <= 65 THEN '51-65' WHEN customer_age > 65 THEN '66+' ELSE 'Unknown' END AS age_group
FROM keyed LEFT JOIN prices USING (product_key, sale_date)
