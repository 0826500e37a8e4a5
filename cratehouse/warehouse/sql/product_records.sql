-- Every staged product with its codes and volume read.
SELECT * REPLACE (
    CASE translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         WHEN 'beer' THEN 'Beer' WHEN 'cola' THEN 'Cola' WHEN 'energy drink' THEN 'Energy Drink'
         WHEN 'juice' THEN 'Juice' WHEN 'soda' THEN 'Soda' END AS category,
    CASE WHEN trim(is_diet, ' ') IN ('Y', 'y') THEN true
         WHEN trim(is_diet, ' ') IN ('N', 'n') THEN false END AS is_diet,
    CASE WHEN regexp_full_match(volume_cm3, ' *\+?\d+ *')
         THEN nullif(try_cast(volume_cm3 AS INTEGER), 0) END AS volume_cm3,
    CASE translate(trim(container, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         WHEN 'can' THEN 'can' WHEN 'bottle' THEN 'bottle' END AS container)
FROM raw_products
