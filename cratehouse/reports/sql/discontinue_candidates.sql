-- The catalogue from the weakest seller up.
SELECT *, quantity / nullif(avg(quantity) OVER (), 0) AS ratio_to_mean,
       row_number() OVER (ORDER BY quantity, product_key)::INTEGER AS position, position <= 2 AS is_candidate
FROM (SELECT product_key, product_name, coalesce(sum(quantity), 0)::BIGINT AS quantity
      FROM dim_product LEFT JOIN fact_sales USING (product_key) WHERE product_key <> -1 GROUP BY ALL)
