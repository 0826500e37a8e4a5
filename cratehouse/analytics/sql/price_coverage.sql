-- How each product's sales came by their price.
SELECT product_key, first_price_date,
       count(line_no) FILTER (sale_date >= first_price_date) AS in_force_lines,
       count(line_no) FILTER (sale_date < first_price_date) AS fallback_lines,
       count(line_no) - count(unit_price) AS unpriced_lines,
       coalesce(sum(amount) FILTER (sale_date < first_price_date), 0) AS fallback_amount
FROM dim_product
LEFT JOIN (SELECT product_id AS product_key, min(effective_date) AS first_price_date
           FROM daily_prices WHERE product_id >= 0 GROUP BY ALL) USING (product_key)
LEFT JOIN fact_sales USING (product_key)
GROUP BY product_key, first_price_date
