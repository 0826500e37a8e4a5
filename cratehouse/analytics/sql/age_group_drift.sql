-- Sales by the customer's age group at the sale and at the end of 2009.
SELECT age_group,
       CASE WHEN birth_date IS NULL OR year(birth_date) > 2009 THEN 'Unknown'
            WHEN 2009 - year(birth_date) < 20 THEN '0-19' WHEN 2009 - year(birth_date) < 40 THEN '20-39'
            WHEN 2009 - year(birth_date) <= 50 THEN '40-50' WHEN 2009 - year(birth_date) <= 65 THEN '51-65'
            ELSE '66+' END AS closing_age_group,
       count(DISTINCT nullif(customer_key, -1)) AS customers, count(*) AS line_count, coalesce(sum(amount), 0) AS amount
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
