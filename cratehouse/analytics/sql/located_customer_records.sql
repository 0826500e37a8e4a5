-- The state and region of every staged customer record.
SELECT row_id, customer_id, coalesce(nullif(trim(state_name, ' '), ''), 'Unknown') AS state,
       coalesce(nullif(trim(region_name, ' '), ''), 'Unknown') AS region
FROM raw_customers LEFT JOIN raw_geography USING (geo_id)
