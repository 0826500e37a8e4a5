-- The least-squares line of log units on log price, by product and customer type.
SELECT product_key, customer_type, count(*) AS line_count, count(DISTINCT unit_price) AS prices,
       CASE WHEN prices > 1 THEN regr_slope(ln(quantity), ln(unit_price)) END AS elasticity,
       CASE WHEN prices > 1 THEN regr_intercept(ln(quantity), ln(unit_price)) END AS intercept
FROM described_facts
WHERE quantity > 0 AND unit_price > 0 AND customer_type IN ('R', 'W')
GROUP BY product_key, customer_type
