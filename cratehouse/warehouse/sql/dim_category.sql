-- The categories in use, numbered alphabetically.
SELECT row_number() OVER (ORDER BY category)::INTEGER AS category_key, category
FROM (SELECT DISTINCT category FROM flat_products WHERE product_key >= 0)
