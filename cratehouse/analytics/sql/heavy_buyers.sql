-- The pairs of customer and product id with at least one in 2,000 of the sales lines.
SELECT customer_id, product_id, count(*) AS line_count
FROM sales_lines
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
QUALIFY line_count * 2000 >= sum(line_count) OVER ()
