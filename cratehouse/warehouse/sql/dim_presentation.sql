-- The pairs of volume and container in use, numbered in that order.
SELECT row_number() OVER (ORDER BY volume_cm3 NULLS FIRST, container)::INTEGER AS presentation_key, *
FROM (SELECT DISTINCT volume_cm3, container FROM flat_products WHERE product_key >= 0)
