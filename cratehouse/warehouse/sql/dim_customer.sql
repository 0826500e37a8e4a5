-- Each customer's latest record with its geography, and the unknown customer.
SELECT customer_id AS customer_key,
       coalesce(nullif(trim(customer_name, ' '), ''), 'Unknown') AS customer_name,
       coalesce(customer_type, 'Unknown') AS customer_type,
       CASE customer_type WHEN 'R' THEN 'Retail' WHEN 'W' THEN 'Wholesale' ELSE 'Unknown' END AS customer_type_label,
       birth_date,
       coalesce(nullif(trim(state_name, ' '), ''), 'Unknown') AS state,
       coalesce(nullif(trim(region_name, ' '), ''), 'Unknown') AS region
FROM customer_records LEFT JOIN raw_geography USING (geo_id)
WHERE customer_id >= 0
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
UNION ALL
SELECT -1, 'Unknown', 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown'
