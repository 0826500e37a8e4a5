-- The highest price of each product for each day on which one takes effect.
SELECT product_id, effective_date, max(unit_price) AS unit_price
FROM raw_prices
WHERE product_id IS NOT NULL AND effective_date IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
