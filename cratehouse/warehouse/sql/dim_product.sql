-- Each product with its links; the unknown product has none.
SELECT product_key, product_name, is_diet, category_key, presentation_key
FROM flat_products p
LEFT JOIN dim_category c ON product_key >= 0 AND p.category = c.category
LEFT JOIN dim_presentation f
       ON product_key >= 0 AND p.volume_cm3 IS NOT DISTINCT FROM f.volume_cm3 AND p.container = f.container
