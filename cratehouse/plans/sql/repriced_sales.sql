-- The sales whose price differs from what was known when 2009 closed, by product and month.
WITH known AS (
    SELECT product_id AS product_key, effective_date, max(unit_price) AS price
    FROM raw_prices
    WHERE effective_date IS NOT NULL AND unit_price IS NOT NULL AND coalesce(entered_at < '2010-01-01', true)
    GROUP BY ALL
), old_prices AS (
    SELECT product_key, sale_date,
           coalesce(arg_max(price, effective_date) FILTER (effective_date <= sale_date),
                    arg_min(price, effective_date))::DECIMAL(22, 2) AS old_price
    FROM (SELECT DISTINCT product_key, sale_date FROM fact_sales WHERE product_key >= 0) JOIN known USING (product_key)
    GROUP BY product_key, sale_date
)
SELECT product_key, date_trunc('month', sale_date)::DATE AS period, count(*) AS line_count,
       coalesce(sum(quantity * old_price), 0) AS old_amount, coalesce(sum(amount), 0) AS new_amount
FROM fact_sales LEFT JOIN old_prices USING (product_key, sale_date)
WHERE unit_price IS DISTINCT FROM old_price
GROUP BY ALL
