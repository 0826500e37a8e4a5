-- Every inbound stock movement with its keys.
SELECT strftime(movement_date, '%Y%m%d')::INTEGER AS date_key, movement_date,
       year(movement_date)::INTEGER AS movement_year, coalesce(product_key, -1) AS product_key, quantity
FROM stock_records LEFT JOIN flat_products ON product_id = product_key
