-- Each product with its category and presentation, and the unknown product.
SELECT product_id AS product_key, coalesce(nullif(trim(product_name, ' '), ''), 'Unknown') AS product_name, is_diet,
       coalesce(category, 'Unknown') AS category, volume_cm3, coalesce(container, 'Unknown') AS container
FROM product_records
WHERE product_id >= 0
UNION ALL
SELECT -1, 'Unknown', NULL, 'Unknown', NULL, 'Unknown'
